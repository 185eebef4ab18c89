SELECT collection, project, id, marker AS old_reflected_id,
       list_sort([name FOR name IN map_keys(fields) IF name <> 'Custom.ReflectedWorkItemId']) AS field_names
FROM editable_items WHERE marker <> ''
