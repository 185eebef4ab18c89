SELECT *, coalesce(source_count = target_count, false) AS matched
FROM (
    SELECT row_id, regexp_replace(table_name, '[-_]?' || regexp_escape(tag) || '$', '') AS base_name,
           (sum(row_count) FILTER (node_point = 'Source'))::BIGINT AS source_count,
           (sum(row_count) FILTER (node_point = 'Target'))::BIGINT AS target_count
    FROM requested_tables GROUP BY ALL
)
