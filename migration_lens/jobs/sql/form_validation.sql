SELECT row_id, form,
       CASE WHEN missing IS NULL THEN 'unknown form' WHEN len(missing) > 0 THEN 'rejected'
           ELSE 'accepted' END AS status,
       coalesce(missing, []) AS missing,
       server_url, project_name, repo_name, branch_name, target_url, target_project
FROM cleaned_rows
