WITH source AS (
    SELECT row_id, branch, path, object_id FROM pairs JOIN seen_git_files USING (collection, project, repo)
), target AS (
    SELECT row_id, branch, path, object_id
    FROM pairs JOIN seen_git_files f
        ON f.collection = target_collection AND f.project = target_project AND f.repo = target_repo
)
SELECT collection, project, repo, branch, path,
       CASE WHEN t.path IS NULL THEN 'missing' WHEN s.path IS NULL THEN 'extra' ELSE 'changed' END AS difference,
       s.object_id AS source_object_id, t.object_id AS target_object_id
FROM source s FULL JOIN target t USING (row_id, branch, path) JOIN pairs USING (row_id)
WHERE s.path IS NULL OR t.path IS NULL OR s.object_id IS DISTINCT FROM t.object_id
