WITH paired AS (
    SELECT *, lag(rev) OVER history AS previous_rev, lag(fields) OVER history AS old_fields
    FROM distinct_revisions WINDOW history AS (PARTITION BY collection, id ORDER BY rev)
), compared AS (
    SELECT *, unnest(list_distinct(list_concat(map_keys(fields), map_keys(old_fields)))) AS field FROM paired
)
SELECT collection, id, rev, field, previous_rev,
       if(field = 'System.AssignedTo', display_name{old_fields[field]}, old_fields[field]) AS old_value,
       if(field = 'System.AssignedTo', display_name{fields[field]}, fields[field]) AS new_value,
       display_name{fields['System.ChangedBy']} AS changed_by
FROM compared
WHERE field <> 'System.ChangedBy' AND old_value IS DISTINCT FROM new_value
