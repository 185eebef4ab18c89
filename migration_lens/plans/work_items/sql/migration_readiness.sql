WITH findings AS (
    SELECT collection, project, if(copy_count > 0, 'migrated', 'remaining') AS finding FROM reconcile_work_items
    UNION ALL SELECT collection, project, unnest(['marker' FOR type IN lacking_types]) FROM validate_reflected_field
    UNION ALL SELECT collection, project, 'type' FROM validate_target_types
    UNION ALL SELECT collection, project, 'node' FROM validate_node_paths
    UNION ALL SELECT collection, project, 'user' FROM validate_users
    UNION ALL SELECT collection, project, status FROM validate_attachments JOIN current_items USING (collection, id)
)
SELECT collection, project,
       count(*) FILTER (finding IN ('migrated', 'remaining')) AS item_count,
       count(*) FILTER (finding = 'migrated') AS migrated,
       count(*) FILTER (finding = 'remaining') AS remaining,
       count(*) FILTER (finding = 'marker') AS lacking_marker,
       count(*) FILTER (finding = 'type') AS missing_types,
       count(*) FILTER (finding = 'node') AS missing_nodes,
       count(*) FILTER (finding = 'user') AS missing_users,
       count(*) FILTER (finding = 'too large') AS oversize_attachments,
       count(*) FILTER (finding IN ('marker', 'type', 'node')) = 0 AS ready
FROM work_item_pairs LEFT JOIN findings USING (collection, project)
GROUP BY ALL
