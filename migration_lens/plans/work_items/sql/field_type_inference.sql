SELECT collection, project, field,
       CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'BIGINT'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'FLOAT'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'BOOLEAN'
            WHEN count(value) > 0 AND count(instant{value}) = count(value) THEN 'TIMESTAMP'
                ELSE 'TEXT' END AS column_type,
       count(value) AS value_count, count(value) < max(items) AS nullable
FROM (SELECT * REPLACE (nullif(value, '') AS value) FROM field_values)
JOIN (SELECT collection, project, count(*) AS items FROM current_items GROUP BY ALL) USING (collection, project)
GROUP BY collection, project, field
