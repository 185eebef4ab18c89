SELECT *, json_extract(body, '$.value[*]') AS entries
FROM api_pages
WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.value') = 'ARRAY' END
