SELECT collection, project, repo, branch, path, first(commit_id ORDER BY page, ordinal) AS commit_id,
       first(c.author.name ORDER BY page, ordinal) AS author,
       first(c.author.date ORDER BY page, ordinal) AS last_modified,
       count(DISTINCT commit_id) AS branch_commit_count
FROM seen_git_files
LEFT JOIN (SELECT *, unnest(changed_paths) AS path FROM seen_commits) c USING (collection, project, repo, branch, path)
GROUP BY ALL
