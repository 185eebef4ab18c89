WITH RECURSIVE contained AS (
    SELECT collection, project, repo, annotation.tagged_object_id AS commit_id, name,
           instant{annotation.tagged_by.date} AS released
    FROM seen_refs WHERE starts_with(name, 'refs/tags/') AND released IS NOT NULL
    UNION
    SELECT collection, project, repo, unnest(parents), name, released
    FROM contained JOIN repository_commits USING (collection, project, repo, commit_id)
)
SELECT collection, project, repo, commit_id, first(name ORDER BY released, name) AS tag_name,
       min(released) AS released_at
FROM repository_commits LEFT JOIN contained USING (collection, project, repo, commit_id)
GROUP BY ALL
