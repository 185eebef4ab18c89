WITH waiting AS (
    SELECT *, map(map_keys(fields),
        [left(regexp_replace(v, '[^ -~\t\r\n]', '', 'g'), 1000000) FOR v IN map_values(fields)]) AS clean
    FROM work_item_pairs JOIN current_items USING (collection, project) ANTI JOIN item_copies USING (collection, id)
)
SELECT collection, project, id, w.target_collection, w.target_project,
       row_number() OVER (
           PARTITION BY collection, project ORDER BY instant{fields['System.ChangedDate']} DESC NULLS LAST, id
       ) AS load_order,
       clean['System.Title'] AS title, clean['System.WorkItemType'] AS work_item_type, clean['System.State'] AS state,
       clean['System.CreatedDate'] AS created_date, clean['System.Description'] AS description2,
       w.target_project || below_root{clean['System.AreaPath']} AS area_path,
       w.target_project || below_root{clean['System.IterationPath']} AS iteration_path,
       server_url || '/' || project || '/_workitems/edit/' || id AS reflected_id
FROM waiting w JOIN validate_reflected_field USING (collection, project)
WHERE status <> 'fail'
