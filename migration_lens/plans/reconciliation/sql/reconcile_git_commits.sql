WITH source AS (
    SELECT row_id, branch, commit_id, page, ordinal FROM pairs JOIN seen_commits USING (collection, project, repo)
), target AS (
    SELECT row_id, branch, commit_id
    FROM pairs JOIN seen_commits c
        ON c.collection = target_collection AND c.project = target_project AND c.repo = target_repo
)
SELECT collection, project, repo, branch, count(s.commit_id) AS source_commits, count(t.commit_id) AS target_commits,
       count(*) - count(t.commit_id) AS missing, count(*) - count(s.commit_id) AS extra,
       first(s.commit_id ORDER BY page, ordinal) FILTER (t.commit_id IS NULL) AS newest_missing,
       if(missing + extra = 0, 'MATCHED', 'NOT MATCHED') AS status
FROM source s FULL JOIN target t USING (row_id, branch, commit_id) JOIN pairs USING (row_id)
GROUP BY collection, project, repo, branch
