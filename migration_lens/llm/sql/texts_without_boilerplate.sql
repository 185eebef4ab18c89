WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
placed AS (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM placed),
spread AS (SELECT trimmed, trimmed <> '' AND count(DISTINCT [source]) >= 4 AS shared FROM lines GROUP BY trimmed),
sizes AS (
  SELECT doc_id, sum(strlen(trimmed)) AS all_bytes, sum(strlen(trimmed) * shared::INT) AS shared_bytes
  FROM lines JOIN spread USING (trimmed) GROUP BY doc_id),
fullest AS (
  SELECT trimmed, first(doc_id ORDER BY shared_bytes DESC, doc_id) AS keeper
  FROM lines JOIN sizes USING (doc_id) WHERE 2 * shared_bytes > all_bytes GROUP BY trimmed),
judged AS (
  SELECT *, shared AND keeper IS DISTINCT FROM doc_id AS removed
  FROM lines JOIN spread USING (trimmed) LEFT JOIN fullest USING (trimmed)),
rebuilt AS (
  SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
    count(*) FILTER (removed) AS n_removed
  FROM judged GROUP BY doc_id)
SELECT doc_id, rebuilt.text, coalesce(n_removed, 0) AS n_removed FROM documents LEFT JOIN rebuilt USING (doc_id)
