WITH links AS (
    SELECT DISTINCT collection, id, relation.url, regexp_split_to_array(substr(relation.url, 21), '%2[Ff]') AS pieces
    FROM item_relations WHERE relation.rel = 'ArtifactLink' AND starts_with(relation.url, 'vstfs:///Git/Commit/')
), repositories AS (
    SELECT collection, project, name AS repo,
           text{element -> 'id'} AS repo_id FROM listed WHERE resource = 'repositories'
    QUALIFY row_number() OVER (PARTITION BY collection, repo_id ORDER BY place) = 1
)
SELECT collection, id, url, pieces[3] AS commit_id, repo AS source_repo, target_project, target_repo,
       CASE WHEN repo IS NULL THEN 'unknown repository' WHEN row_id IS NULL THEN 'unmapped'
            WHEN EXISTS (FROM git_commits c WHERE c.collection = target_collection AND c.project = target_project
                                              AND c.repo = target_repo AND c.commit_id = pieces[3]) THEN 'ok'
            ELSE 'commit missing' END AS status
FROM (SELECT *, pieces[2] AS repo_id FROM links WHERE len(pieces) = 3 AND NOT list_contains(pieces, ''))
LEFT JOIN repositories USING (collection, repo_id)
LEFT JOIN pairs USING (collection, project, repo)
