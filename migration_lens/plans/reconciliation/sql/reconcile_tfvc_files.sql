WITH files AS (
    SELECT collection, project, substr(path, length(project) + 4) AS relative_path, size
    FROM seen_tfvc_items WHERE NOT folder AND starts_with(path, '$/' || project || '/')
), source AS (
    SELECT row_id, relative_path, size FROM pairs JOIN files USING (collection, project)
), target AS (
    SELECT row_id, relative_path,
           size FROM pairs JOIN files f ON f.collection = target_collection AND f.project = target_project
)
SELECT collection, project, relative_path,
       CASE WHEN t.row_id IS NULL THEN 'missing' WHEN s.row_id IS NULL THEN 'extra'
            WHEN s.size IS NULL OR t.size IS NULL THEN 'unknown size' ELSE 'size' END AS difference,
       s.size AS source_size, t.size AS target_size
FROM source s FULL JOIN target t USING (row_id, relative_path) JOIN pairs USING (row_id)
WHERE form = 'tfvc_migration' AND coalesce(s.size <> t.size, true)
