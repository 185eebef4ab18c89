SELECT collection, project, kind, source_path, target_path, item_count
FROM (SELECT *, target_project || below_root{source_path} AS target_path FROM used_node_paths) u
WHERE NOT EXISTS (FROM listed n
    WHERE resource = 'nodes' AND n.collection = target_collection AND n.project = target_project
                                  AND text{element -> 'structureType'} = kind
                                  AND lower(text{element -> 'path'}) = lower(target_path))
