SELECT collection, i.project, id, c.target_id,
       count(*) FILTER (fate = 'same') AS same, count(*) FILTER (fate = 'changed') AS changed,
       count(*) FILTER (fate = 'pending') AS pending, count(*) FILTER (fate = 'left_out') AS left_out,
       count(*) FILTER (fate = 'missing') AS missing, count(*) FILTER (fate = 'extra') AS extra,
       CASE WHEN extra > 0 AND pending + missing > 0 THEN 'conflict' WHEN missing > 0 THEN 'incomplete'
            WHEN changed + extra > 0 THEN 'altered' WHEN pending > 0 THEN 'behind' ELSE 'complete' END AS verdict
FROM item_copies c
JOIN current_items i USING (collection, id)
LEFT JOIN reconcile_work_item_revisions USING (collection, id)
GROUP BY 1, 2, 3, 4
