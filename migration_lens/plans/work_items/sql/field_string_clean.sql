SELECT collection, id, field, left(kept, 1000000) AS cleaned, (length(value) - length(kept))::INT AS removed,
       length(kept) > 1000000 AS truncated
FROM (SELECT *, regexp_replace(value, '[^ -~\t\r\n]', '', 'g') AS kept FROM field_values)
WHERE cleaned <> value
