-- The objects in good pages. `place` orders them.
SELECT *, [page_id, position] AS place, text{element -> 'name'} AS name
FROM (
    SELECT collection, project, resource, page_id, unnest(entries) AS element,
           (generate_subscripts(entries, 1) - 1)::INT AS position
    FROM good_pages
)
WHERE json_type(element) = 'OBJECT'
