WITH RECURSIVE orders(filter_order) AS (
  SELECT ''
  UNION ALL SELECT filter_order || unnest(string_split(translate('ABCDE', filter_order, ''), ''))
            FROM orders WHERE length(filter_order) < 5),
split AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
    regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
  FROM documents),
judged AS (
  SELECT part, concat(
      if(len(words) < 100, 'A', ''), if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
      if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', ''),
      if(regexp_matches(whole, '[#$%&*|]'), 'D', ''), if(min(doc_id) OVER (PARTITION BY whole) < doc_id, 'E', '')
    ) AS failed,
    doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
    doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS bad
  FROM split),
stepped AS (
  SELECT *, contains(failed, filter_order[step]) AS fails,
    NOT list_has_any(regexp_extract_all(failed, '.'), regexp_extract_all(left(filter_order, step - 1), '.')) AS arrives
  FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step
        FROM (SELECT *, unnest((SELECT list(filter_order) FROM orders WHERE length(filter_order) = 5)) AS filter_order
              FROM judged))),
counted AS (
  SELECT part, filter_order, step, count(*) FILTER (arrives AND NOT fails) AS kept,
    count(*) FILTER (arrives AND fails) AS removed, count(*) FILTER (fails AND NOT arrives) AS redundant,
    count(*) FILTER (failed = filter_order[step]) AS unique_fails,
    count(*) FILTER (arrives AND fails AND good) AS good_lost, count(*) FILTER (arrives AND fails AND bad) AS toxic_lost
  FROM stepped GROUP BY part, filter_order, step)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
