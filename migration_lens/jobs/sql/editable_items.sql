SELECT *, coalesce(fields['Custom.ReflectedWorkItemId'], '') AS marker
FROM current_items
WHERE fields['System.WorkItemType']
    IN ('Shared Steps', 'Shared Parameter', 'Test Case', 'Requirement', 'Task', 'User Story', 'Bug')
