SELECT r.collection, r.project, r.name AS repo,
       list_sort(list_distinct(list(
           CASE WHEN f.project_name IS NOT NULL AND f.repo_name IS NOT NULL THEN f.branch_name END
       ))) AS branches,
       min(f.row_id) AS first_row_id
FROM listed r JOIN accepted_rows f ON f.collection = r.collection
WHERE r.resource = 'repositories' AND r.project IS NOT NULL AND r.name <> '' AND f.form = 'git_scope'
  AND (f.project_name IS NULL OR (lower(f.project_name) = lower(r.project) AND coalesce(f.repo_name = r.name, true)))
GROUP BY ALL
