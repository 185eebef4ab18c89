SELECT *, coalesce(is_folder, git_object_type = 'tree', false) AS folder FROM git_items WHERE path <> ''
QUALIFY row_number() OVER (PARTITION BY collection, project, repo, branch, path ORDER BY page, ordinal) = 1
