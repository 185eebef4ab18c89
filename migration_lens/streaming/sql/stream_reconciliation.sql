SELECT collection, project, repo, count(*) FILTER (in_source) AS source_refs,
       count(*) FILTER (in_target) AS target_refs,
       count(*) FILTER (in_source AND in_target AND source_object_id IS NOT DISTINCT FROM target_object_id)
           AS equal_refs,
       CASE WHEN count(name) = 0 THEN 'EMPTY' WHEN count(name) = equal_refs THEN 'MATCHED'
           ELSE 'NOT MATCHED' END AS status
FROM pairs LEFT JOIN paired_refs USING (row_id)
WHERE form = 'git_migration'
GROUP BY collection, project, repo
