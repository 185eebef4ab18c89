SELECT collection, project, coalesce(fields['System.WorkItemType'], 'N/A') AS work_item_type, count(*) AS item_count
FROM current_items JOIN project_scope USING (collection, project)
WHERE form = 'workitem_scope'
GROUP BY ALL
