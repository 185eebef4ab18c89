SELECT * EXCLUDE (branch) FROM git_commits WHERE commit_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY collection, project, repo, commit_id ORDER BY page, ordinal, branch NULLS FIRST
) = 1
