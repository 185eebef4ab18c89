WITH safe AS (
    SELECT * FROM replayed_paths
    WHERE version IS NULL AND content IS NOT NULL
      AND NOT regexp_matches(relative_path, '[\x00-\x1f]') AND strlen(relative_path) <= 1024
      AND len([s FOR s IN string_split(relative_path, '/') IF s IN ('', '.', '..') OR strlen(s) > 200]) = 0
)
SELECT collection, project, relative_path, octet_length(content) AS size_bytes, sha256(content) AS sha256,
       has_control_bytes AS is_binary
FROM safe f
WHERE NOT EXISTS (FROM safe o WHERE o.collection = f.collection AND o.project = f.project
                                AND starts_with(o.relative_path, f.relative_path || '/'))
