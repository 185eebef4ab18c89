WITH keyed AS (
    SELECT *, CASE WHEN resource IN ('projects', 'repositories', 'shelvesets') THEN 'id'
                   WHEN resource IN ('tfvc_branches', 'nodes') THEN 'path'
                   WHEN resource = 'processes' THEN 'typeId' WHEN resource = 'users' THEN 'uniqueName'
                   ELSE 'name' END AS member,
           text{json_extract(element, member)} AS element_key
    FROM listed
)
SELECT collection, project, resource, element_key, name, page_id, position, count(*) OVER same_key AS sightings
FROM keyed WHERE element_key <> ''
WINDOW same_key AS (PARTITION BY collection, project, resource, element_key)
QUALIFY place = min(place) OVER same_key
