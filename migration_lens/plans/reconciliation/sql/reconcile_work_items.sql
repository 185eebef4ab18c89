SELECT collection, project, id, coalesce(copies, 0) AS copy_count, target_id,
       [name FOR name IN ['System.CreatedDate', 'System.State', 'System.Tags', 'System.Title', 'System.WorkItemType']
        IF target_id IS NOT NULL AND fields[name] IS DISTINCT FROM target_fields[name]] AS differing,
       CASE WHEN copy_count = 0 THEN 'missing' WHEN copy_count > 1 THEN 'duplicated'
            WHEN len(differing) > 0 THEN 'different' ELSE 'same' END AS status
FROM work_item_pairs JOIN current_items USING (collection, project) LEFT JOIN item_copies USING (collection, id)
