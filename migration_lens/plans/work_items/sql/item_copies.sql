SELECT s.collection, s.id, count(*) AS copies, min(t.id) AS target_id, arg_min(t.fields, t.id) AS target_fields
FROM work_item_pairs
JOIN current_items s USING (collection, project)
JOIN current_items t ON t.collection = target_collection AND t.project = target_project
WHERE ends_with(t.fields['Custom.ReflectedWorkItemId'],
    '/' || s.collection || '/' || s.project || '/_workitems/edit/' || s.id)
GROUP BY ALL
