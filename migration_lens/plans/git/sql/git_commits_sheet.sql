SELECT collection, project, repo, branch, commit_id, comment AS commit_message, author.name AS author,
       c.author.date AS commit_date
FROM seen_commits c
