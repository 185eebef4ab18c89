SELECT collection, project, repo, count(DISTINCT commit_id) AS commit_count, count(DISTINCT branch) AS branch_count,
       count(DISTINCT [branch, commit_id]) FILTER (branch IS NOT NULL) AS branch_commit_count,
       min(instant{author.date}) AS first_commit_at, max(instant{author.date}) AS last_commit_at
FROM git_commits WHERE commit_id <> '' GROUP BY ALL
