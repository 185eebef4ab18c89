WITH texts AS (
  SELECT 'document' AS side, doc_id AS id, text FROM documents
  UNION ALL SELECT 'item', item_id, text FROM benchmark),
split AS (
  SELECT side, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
placed AS (SELECT side, id, words, unnest(range(1, len(words) + 1)) AS place FROM split),
windows AS (
  SELECT id AS item_id, least(len(words), 10) AS width, array_to_string(words[place:place + 9], ' ') AS passage
  FROM placed WHERE side = 'item' AND (place = 1 OR place + 9 <= len(words))),
probes AS (
  SELECT id, place, array_to_string(words[place:place + width - 1], ' ') AS passage
  FROM placed JOIN (SELECT DISTINCT width FROM windows) ON side = 'document' AND place + width - 1 <= len(words)),
hits AS (
  SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS word
  FROM probes JOIN windows USING (passage))
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
  count(DISTINCT item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
  count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE side = 'document' GROUP BY id
