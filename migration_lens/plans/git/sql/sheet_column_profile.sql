-- The row of nulls makes each column appear even if the sheet is empty; it is taken off the null count.
WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR FROM git_source_code_sheet UNION ALL BY NAME SELECT NULL AS path
)
SELECT column_name, count(*) - count(value) - 1 AS null_count, coalesce(max(length(value)), 0)::INT AS max_length,
       least(greatest(max(length(value)), length(column_name)) + 2, 30)::INT AS width,
       count(*) FILTER (regexp_full_match(value, '-?[0-9]+')) AS number_like,
       count(*) FILTER (contains(value, '-') AND contains(value, ':')) AS date_like
FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
