SELECT * FROM git_refs WHERE name <> ''
QUALIFY row_number() OVER (PARTITION BY collection, project, repo, name ORDER BY page, ordinal) = 1
