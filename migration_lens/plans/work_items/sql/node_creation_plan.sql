WITH targets AS (
    SELECT *, string_split(target_project || below_root{source_path}, '\') AS levels FROM used_node_paths
), needed AS (
    SELECT *, array_to_string(levels[:depth + 1], '\') AS node
    FROM (SELECT *, unnest(range(1, len(levels)))::INT AS depth FROM targets)
)
SELECT target_collection, target_project, kind, min(node) AS path, depth
FROM needed
WHERE NOT EXISTS (
    FROM listed n WHERE resource = 'nodes' AND n.collection = target_collection AND n.project = target_project
                    AND text{element -> 'structureType'} = kind AND lower(text{element -> 'path'}) = lower(node)
)
GROUP BY target_collection, target_project, kind, lower(node), depth
