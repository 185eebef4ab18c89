WITH counted AS (
    SELECT collection, work_item_type, field, value, count(*) AS uses FROM field_values WHERE value <> '' GROUP BY ALL
), sizes AS (
    SELECT collection, coalesce(fields['System.WorkItemType'], 'N/A') AS work_item_type, count(*) AS items
    FROM current_items GROUP BY ALL
)
SELECT collection, work_item_type, field, sum(uses)::BIGINT AS filled, sum(uses) / max(items) AS fill_rate,
       count(*) AS distinct_values, max(length(value))::INT AS max_length,
       first(value ORDER BY uses DESC, value) AS top_value
FROM counted JOIN sizes USING (collection, work_item_type)
GROUP BY ALL
