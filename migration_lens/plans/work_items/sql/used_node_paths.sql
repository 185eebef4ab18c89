WITH uses AS (
    SELECT collection, project, id, unnest(['area', 'iteration']) AS kind,
           unnest([fields['System.AreaPath'], fields['System.IterationPath']]) AS source_path
    FROM (SELECT collection, project, id, fields FROM current_items
          UNION ALL SELECT collection, project, id, fields FROM work_item_revisions)
)
SELECT collection, project, target_collection, target_project, kind, source_path, count(DISTINCT id) AS item_count
FROM uses JOIN work_item_pairs USING (collection, project)
WHERE source_path <> ''
GROUP BY ALL
