WITH revisions AS (
    SELECT collection, id, rev, target_collection, target_project, replay_order, changed_date,
           regexp_replace(final_type, '[^ -~\t\r\n]', '', 'g') AS clean_type,
           map(map_keys(fields),
               [left(regexp_replace(v, '[^ -~\t\r\n]', '', 'g'), 1000000) FOR v IN map_values(fields)]) AS clean,
           display_name{fields['System.AssignedTo']} AS assignee, display_name{fields['System.ChangedBy']} AS editor
    FROM work_item_migration_job
    JOIN distinct_revisions USING (collection, id)
    JOIN revision_replay USING (collection, id, rev)
), split AS (
    SELECT *, string_split(clean['System.AreaPath'], '\') AS areas,
           string_split(clean['System.IterationPath'], '\') AS iterations
    FROM revisions
), tagged AS (
    SELECT *, [trimmed{tag} FOR tag IN ['OriginalState:' || nullif(clean['System.State'], '')]
                                       || coalesce(areas[4:], [])] AS offered
    FROM split
)
SELECT collection, id, rev, target_collection, target_project, replay_order, changed_date,
       if(clean_type = 'User Story', 'Product Backlog Item', clean_type) AS work_item_type,
       clean['System.Title'] AS title,
       CASE clean['System.State'] WHEN 'Active' THEN 'Committed' WHEN 'Resolved' THEN 'Committed'
            WHEN 'Closed' THEN 'Done' ELSE clean['System.State'] END AS state,
       coalesce(array_to_string([tag FOR tag, n IN offered IF tag <> '' AND list_position(offered, tag) = n], '; '), '')
           AS tags,
       coalesce(a.mapped_user, clean['System.AssignedTo']) AS assigned_to,
       coalesce(e.mapped_user, clean['System.ChangedBy']) AS changed_by,
       CASE WHEN areas[2] = 'Legacy' THEN array_to_string([target_project, 'Archive'] || areas[3:], '\')
            ELSE target_project || below_root{clean['System.AreaPath']} END AS area_path,
       CASE WHEN len(iterations) > 1 AND regexp_full_match(iterations[-1], 'Sprint [0-9]+')
                THEN target_project || '\Sprints\' || substr(iterations[-1], 8)
            ELSE target_project || below_root{clean['System.IterationPath']} END AS iteration_path
FROM tagged
LEFT JOIN user_entries a ON a.source_user = assignee
LEFT JOIN user_entries e ON e.source_user = editor
