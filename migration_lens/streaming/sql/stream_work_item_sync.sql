SELECT collection, id, rev, target_collection, target_project, work_item_type,
       fields['System.Title'] AS title, fields['System.State'] AS state,
       target_project || below_root{fields['System.AreaPath']} AS area_path,
       coalesce(mapped_user, source_user) AS assignee, count(*) OVER (PARTITION BY collection, id) AS revisions_seen
FROM (SELECT *, display_name{fields['System.AssignedTo']} AS source_user FROM distinct_revisions)
JOIN work_item_pairs USING (collection, project)
LEFT JOIN user_entries USING (source_user)
QUALIFY rev = max(rev) OVER (PARTITION BY collection, id)
