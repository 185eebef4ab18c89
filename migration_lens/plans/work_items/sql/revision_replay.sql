SELECT collection, id, rev, (row_number() OVER history)::INT AS replay_order,
       first_value(work_item_type) OVER (PARTITION BY collection, id ORDER BY rev DESC) AS final_type,
       work_item_type IS DISTINCT FROM final_type AS retyped,
       rev::BIGINT - lag(rev, 1, 0) OVER history - 1 AS missing_before,
       instant{changed_date} AS changed_at,
       lead(rev, 3) OVER history IS NULL AS within_limit
FROM distinct_revisions
WINDOW history AS (PARTITION BY collection, id ORDER BY rev)
