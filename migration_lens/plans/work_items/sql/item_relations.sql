SELECT collection, project, id, unnest(relations) AS relation, (generate_subscripts(relations, 1) - 1)::INT AS position
FROM current_items
