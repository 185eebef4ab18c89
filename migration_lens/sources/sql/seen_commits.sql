SELECT * FROM git_commits WHERE commit_id <> '' AND branch IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection, project, repo, branch, commit_id ORDER BY page, ordinal) = 1
