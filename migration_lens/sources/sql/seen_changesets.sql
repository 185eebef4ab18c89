SELECT * FROM tfvc_changesets
QUALIFY row_number() OVER (PARTITION BY collection, project, changeset_id ORDER BY page, ordinal) = 1
