SELECT collection, project, relative_path, target_path, if(on_target, 'edit', 'add') AS change_type,
       -1 AS encoding, 'base64encoded' AS content_type, to_base64(content) AS content
FROM replayed_paths p
WHERE version IS NULL AND p.content IS NOT NULL
