WITH items AS (
    SELECT collection, project, id, fields, target_id IS NOT NULL AS copied, status = 'fail' AS unmarked
    FROM work_item_selection
    JOIN current_items USING (collection, project, id)
    JOIN validate_reflected_field USING (collection, project)
    LEFT JOIN item_copies USING (collection, id)
    WHERE selection = 'open'
), states AS (
    SELECT collection, project, id, rev, copied, EXISTS (
        FROM validate_node_paths m WHERE m.collection = s.collection AND m.project = s.project
            AND source_path = if(kind = 'area', fields['System.AreaPath'], fields['System.IterationPath'])
    ) AS lacking
    FROM (SELECT collection, project, id, NULL AS rev, copied, fields FROM items
          UNION ALL SELECT collection, items.project, id, rev, copied, r.fields
                    FROM items JOIN distinct_revisions r USING (collection, id)) s
), outcomes AS (
    SELECT collection, project, id, unnest(['stop', 'skip']) AS on_missing_node, unnest([
        CASE WHEN copied THEN 'exists' WHEN unmarked THEN 'no marker' WHEN blocked THEN 'stopped' ELSE 'moved' END,
        CASE WHEN copied THEN 'exists' WHEN unmarked THEN 'no marker' WHEN lacking THEN 'skipped' ELSE 'moved' END
    ]) AS outcome
    FROM items
    JOIN (SELECT collection, id, lacking FROM states WHERE rev IS NULL) USING (collection, id)
    JOIN (SELECT collection, project, bool_or(lacking AND NOT copied) AS blocked FROM states GROUP BY ALL)
        USING (collection, project)
), embedded AS (
    SELECT collection, project, id, unnest(attachment_ids{body}) AS attachment_id
    FROM (SELECT collection, project, id, NULL AS ordinal, fields['System.Description'] AS body FROM items
          UNION SELECT i.collection, i.project, id, ordinal, c.text
                FROM items i JOIN work_item_comments c ON c.collection = i.collection AND work_item_id = id)
), written AS (
    SELECT collection, id, NULL AS way, 'revision' AS part FROM states WHERE rev IS NOT NULL AND NOT lacking
    UNION ALL SELECT collection, id, NULL, 'attachment' FROM validate_attachments WHERE status = 'ok'
    UNION ALL SELECT collection, id, NULL, 'repair'
              FROM embedded JOIN stored_uploads USING (collection, project, attachment_id)
    UNION ALL SELECT l.collection, l.id, on_missing_node, 'link'
              FROM item_links l
              JOIN outcomes o ON (o.collection, o.project, o.id) = (l.collection, l.project, linked_id)
              WHERE outcome IN ('moved', 'exists')
)
SELECT on_missing_node, o.collection, project, o.id, outcome,
       count(*) FILTER (part = 'revision') AS revision_count, count(*) FILTER (part = 'link') AS link_count,
       count(*) FILTER (part = 'attachment') AS attachment_count, count(*) FILTER (part = 'repair') AS repaired_count
FROM outcomes o
LEFT JOIN written w ON w.collection = o.collection AND w.id = o.id AND outcome = 'moved'
    AND coalesce(way, on_missing_node) = on_missing_node
GROUP BY ALL
