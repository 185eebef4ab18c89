WITH summed AS (
    SELECT min(row_id) AS row_id, count(*) AS entries,
           count(DISTINCT [target_collection, target_project, target_repo]) > 1 AS contradicted
    FROM pair_entries GROUP BY form, collection, project, repo
)
SELECT row_id, form, collection, project, repo, target_collection, target_project, target_repo, entries, contradicted,
       count(*) OVER (PARTITION BY form, target_collection, target_project, target_repo) > 1 AS shared_target
FROM pairs JOIN summed USING (row_id)
