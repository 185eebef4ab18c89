SELECT collection, id, position, relation.name, relation.resource_size AS size_bytes,
       CASE WHEN size_bytes IS NULL OR size_bytes < 0 THEN 'unknown size'
            WHEN size_bytes > 480000000 THEN 'too large' ELSE 'ok' END AS status
FROM item_relations WHERE relation.rel = 'AttachedFile'
