WITH items AS (
    SELECT collection, project, id, p.target_collection, target_id, target_fields
    FROM work_item_pairs p
    JOIN current_items USING (collection, project)
    JOIN validate_reflected_field USING (collection, project)
    LEFT JOIN item_copies USING (collection, id)
    WHERE status <> 'fail'
), own AS (
    SELECT i.collection, i.id, work_item_type AS own_type, instant{changed_date} AS own_at
    FROM items i JOIN distinct_revisions r ON r.collection = target_collection AND r.id = target_id
), marks AS (
    SELECT collection, id, greatest(last_at, instant{target_fields['System.ChangedDate']}) AS mark, own_count
    FROM items
    LEFT JOIN (SELECT collection, id, max(own_at) AS last_at, count(*) AS own_count FROM own GROUP BY ALL)
        USING (collection, id)
), pending AS (
    SELECT * FROM marks JOIN revision_replay USING (collection, id) JOIN distinct_revisions USING (collection, id, rev)
    QUALIFY mark IS NULL OR bool_or(changed_at > mark) OVER (PARTITION BY collection, id ORDER BY rev)
), last_pending AS (
    SELECT collection, id, final_type, fields, count(*) OVER (PARTITION BY collection, id) AS gained
    FROM pending QUALIFY rev = max(rev) OVER (PARTITION BY collection, id)
)
SELECT collection, project, id, target_id,
       CASE WHEN target_id IS NULL THEN 'create' WHEN gained > 0 THEN 'update' ELSE 'keep' END AS action,
       coalesce(gained, 0) AS appended, appended + coalesce(own_count, 0) AS history_count,
       (SELECT count(*) FROM own o WHERE (o.collection, o.id) = (i.collection, i.id)
                                     AND gained > 0 AND own_type IS DISTINCT FROM final_type) AS retyped,
       left(regexp_replace(fields['System.Title'], '[^ -~\t\r\n]', '', 'g'), 1000000) AS title,
       left(regexp_replace(fields['System.State'], '[^ -~\t\r\n]', '', 'g'), 1000000) AS state
FROM items i JOIN marks USING (collection, id) LEFT JOIN last_pending USING (collection, id)
