SELECT collection, project, repo, name AS ref_name, replace(name, 'refs/tags/', '') AS tag_name, object_id AS tag_id,
       annotation.message AS tag_message, commit_id, comment AS commit_message, annotation.tagged_by.name AS author,
       replace(string_split(annotation.tagged_by.date, 'Z')[1], 'T', ' ') AS date_time
FROM seen_refs JOIN repository_commits USING (collection, project, repo)
WHERE starts_with(name, 'refs/tags/') AND annotation.tagged_object_id = commit_id
