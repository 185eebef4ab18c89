SELECT collection, project, id, coalesce(fields['System.WorkItemType'], 'N/A') AS work_item_type,
       unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value
FROM current_items
