WITH sent AS (
    SELECT *, if(has_control_bytes, NULL, TRY(decode(content))) AS as_text
    FROM replayed_paths WHERE version IS NULL AND content IS NOT NULL
)
SELECT collection, project, relative_path, target_path, if(on_target, 'edit', 'add') AS change_type,
       if(as_text IS NULL, -1, 65001) AS encoding, if(as_text IS NULL, 'base64encoded', 'rawText') AS content_type,
       coalesce(replace(replace(as_text, e'\r\n', e'\n'), e'\r', e'\n'), to_base64(content)) AS content, version
FROM sent
UNION ALL
SELECT collection, project, relative_path, target_path, 'delete', NULL, NULL, NULL, version
FROM replayed_paths WHERE version IS NOT NULL AND on_target_at_version
