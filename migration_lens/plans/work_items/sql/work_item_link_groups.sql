WITH RECURSIVE edges AS (
    SELECT collection, id, linked_id FROM live_links UNION SELECT collection, linked_id, id FROM live_links
), reached AS (
    SELECT collection, id, id AS start FROM current_items
    UNION
    SELECT collection, linked_id, start FROM reached JOIN edges USING (collection, id) WHERE linked_id > start
), members AS (
    SELECT collection, project, id,
           min(start) AS group_id FROM current_items JOIN reached USING (collection, id) GROUP BY ALL
)
SELECT collection, id, group_id, count(*) OVER same_group AS group_size,
       count(DISTINCT project) OVER same_group AS project_count
FROM members WINDOW same_group AS (PARTITION BY collection, group_id)
