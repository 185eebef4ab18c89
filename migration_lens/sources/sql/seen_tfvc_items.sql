SELECT *, coalesce(is_folder, size = 0, false) AS folder FROM tfvc_items WHERE path <> ''
QUALIFY row_number() OVER (PARTITION BY collection, project, path ORDER BY page, ordinal) = 1
