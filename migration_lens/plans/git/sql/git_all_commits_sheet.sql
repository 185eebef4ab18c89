SELECT collection, project, repo, commit_id, author.name AS author, comment AS commit_message,
       c.author.date AS commit_date,
       coalesce((SELECT arg_max(name, [t.page, t.ordinal]) FROM seen_refs t
                 WHERE t.collection = c.collection AND t.project = c.project AND t.repo = c.repo
                   AND starts_with(name, 'refs/tags/') AND coalesce(peeled_object_id, object_id) = commit_id),
                'not tagged') AS tag_name
FROM repository_commits c
