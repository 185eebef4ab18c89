SELECT collection, project, batch_no, count(*)::INT AS id_count, min(id) AS first_id, max(id) AS last_id,
       string_agg(id, ',' ORDER BY id) AS id_list
FROM (SELECT *, (row_number() OVER (PARTITION BY collection, project ORDER BY id) - 1) // 200 AS batch_no
    FROM current_items)
GROUP BY ALL
