SELECT row_id, form, server_url, target_url, collection, project_name AS project,
       CASE WHEN form = 'git_migration' THEN repo_name END AS repo,
       target_collection, coalesce(target_project, project_name) AS target_project,
       CASE WHEN form = 'git_migration' THEN coalesce(target_repo, repo_name) END AS target_repo
FROM accepted_rows
WHERE form IN ('git_migration', 'tfvc_migration', 'workitem_migration')
