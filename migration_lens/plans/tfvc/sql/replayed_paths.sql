-- Per pair and relative path: its first plain delete, its newest content, and the target's items at that path.
WITH folded AS (
    SELECT collection, project, target_collection, target_project,
           ltrim(substr(path, length(project) + 3), '/') AS relative_path,
           min(changeset_id) FILTER (change_type = 'delete') AS version,
           first(content ORDER BY changeset_id DESC, ordinal) FILTER (content IS NOT NULL) AS content
    FROM pairs JOIN tfvc_changes USING (collection)
    WHERE form = 'tfvc_migration' AND starts_with(path, '$/' || project)
    GROUP BY ALL
), placed AS (
    SELECT *, replace('$/' || target_project || '/' || relative_path, '\', '/') AS target_path,
           regexp_matches(left(hex(content), 2048), '^(..)*?(0[0-6BEF]|1[0-9AC-F]|7F)') AS has_control_bytes
    FROM folded WHERE relative_path <> ''
)
SELECT *,
       EXISTS (FROM tfvc_items i WHERE i.collection = target_collection AND i.path = target_path) AS on_target,
       EXISTS (FROM tfvc_items i WHERE i.collection = target_collection AND i.path = target_path
                                   AND coalesce(i.version <= p.version, true)) AS on_target_at_version
FROM placed p
