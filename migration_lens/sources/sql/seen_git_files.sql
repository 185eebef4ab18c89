SELECT collection, project, repo, branch, path, object_id, size
FROM seen_git_items LEFT JOIN (SELECT DISTINCT * FROM git_blobs) USING (object_id)
WHERE NOT folder
