WITH RECURSIVE tree AS (
    SELECT collection, id, min(linked_id) FILTER (rel = 'System.LinkTypes.Hierarchy-Reverse') AS parent_id
    FROM current_items LEFT JOIN live_links USING (collection, id) GROUP BY ALL
), rooted AS (
    SELECT collection, id, id AS root_id, 0 AS depth FROM tree WHERE parent_id IS NULL
    UNION ALL
    SELECT t.collection, t.id, root_id,
           depth + 1 FROM rooted r JOIN tree t ON t.collection = r.collection AND t.parent_id = r.id
)
SELECT collection, id, parent_id, root_id, depth,
       root_id IS NULL AS cyclic FROM tree LEFT JOIN rooted USING (collection, id)
