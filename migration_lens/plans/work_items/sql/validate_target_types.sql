WITH used AS (
    SELECT *, coalesce(fields['System.WorkItemType'], 'N/A') AS source_type,
           if(source_type = 'User Story', 'Product Backlog Item', source_type) AS target_type
    FROM work_item_pairs JOIN current_items USING (collection, project)
)
SELECT collection, project, source_type, target_type, count(*) AS item_count
FROM used
WHERE NOT EXISTS (FROM listed t WHERE resource = 'workitem_types' AND t.collection = target_collection
                                  AND t.project = target_project AND t.name = target_type)
GROUP BY ALL
