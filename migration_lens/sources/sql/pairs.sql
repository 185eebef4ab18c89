SELECT * FROM pair_entries
QUALIFY row_number() OVER (PARTITION BY form, collection, project, repo ORDER BY row_id) = 1
