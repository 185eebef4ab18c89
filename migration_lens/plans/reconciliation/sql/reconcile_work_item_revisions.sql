WITH moved AS (
    SELECT collection, project, id, target_collection, target_project, target_id,
           instant{target_fields['System.ChangedDate']} AS copy_at
    FROM item_copies JOIN current_items USING (collection, id) JOIN work_item_pairs USING (collection, project)
), dated AS (
    SELECT collection, id, rev, fields, instant{changed_date} AS changed_at,
           coalesce(changed_at::VARCHAR, concat_ws(' ', 'text', changed_date)) AS date,
           row_number() OVER (PARTITION BY collection, id, date ORDER BY rev DESC) AS turn
    FROM distinct_revisions
), own AS (
    SELECT m.collection, m.id, d.* EXCLUDE (collection, id) FROM moved m JOIN dated d USING (collection, id)
), copied AS (
    SELECT m.collection, m.id, d.* EXCLUDE (collection, id)
    FROM moved m JOIN dated d ON d.collection = target_collection AND d.id = target_id
), paired AS (
    SELECT collection, project, id, target_id, s.rev AS source_rev, t.rev AS target_rev,
           coalesce(s.changed_at, t.changed_at) AS changed_at,
           greatest(copy_at, max(t.changed_at) OVER (PARTITION BY collection, id)) AS mark,
           coalesce(list_sort([name FOR name IN map_keys(s.fields)
               IF t.rev IS NOT NULL AND name <> 'System.WorkItemType' AND s.fields[name] IS NOT NULL AND CASE
                   WHEN name IN ('System.AreaPath', 'System.IterationPath')
                       THEN (target_project || below_root{s.fields[name]}) IS DISTINCT FROM t.fields[name]
                   WHEN regexp_matches(name, '\.(AssignedTo|(Changed|Created|Activated|Resolved|Closed)By)$')
                       THEN display_name{s.fields[name]} IS DISTINCT FROM display_name{t.fields[name]}
                   ELSE s.fields[name] IS DISTINCT FROM t.fields[name] END]), []) AS differing
    FROM own s FULL JOIN copied t USING (collection, id, date, turn) JOIN moved USING (collection, id)
)
SELECT collection, project, id, target_id, source_rev, target_rev, changed_at,
       CASE WHEN source_rev IS NULL THEN 'extra'
            WHEN target_rev IS NOT NULL THEN if(len(differing) = 0, 'same', 'changed')
            WHEN mark IS NULL OR bool_or(changed_at > mark) OVER (PARTITION BY collection, id ORDER BY source_rev)
                THEN 'pending'
            ELSE 'missing' END AS fate,
       differing
FROM paired
