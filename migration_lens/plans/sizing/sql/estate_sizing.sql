WITH projects AS (
    SELECT collection, project FROM git_items UNION SELECT collection, project FROM git_commits
    UNION SELECT collection, project FROM tfvc_items UNION SELECT collection, project FROM tfvc_changesets
    UNION SELECT collection, project FROM work_items
), parts AS (
    SELECT * FROM projects
    UNION ALL BY NAME SELECT collection, project, 1 AS git_files FROM seen_git_files
    UNION ALL BY NAME SELECT collection, project, max(size) AS git_stored_bytes
                      FROM seen_git_files GROUP BY collection, project, repo, object_id
    UNION ALL BY NAME SELECT collection, project, 1 AS git_commit_count FROM repository_commits
    UNION ALL BY NAME SELECT collection, project, 1 AS tfvc_item_count, size AS tfvc_bytes FROM seen_tfvc_items
    UNION ALL BY NAME SELECT collection, project, 1 AS changeset_count FROM seen_changesets
    UNION ALL BY NAME SELECT collection, project, 1 AS work_item_count FROM current_items
)
SELECT CASE grouping(collection, project) WHEN 0 THEN 'project' WHEN 1 THEN 'collection' ELSE 'total' END AS level,
       collection, project, coalesce(sum(COLUMNS(* EXCLUDE (collection, project))), 0)::BIGINT
FROM parts GROUP BY ROLLUP (collection, project)
