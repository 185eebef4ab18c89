WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
    [('0x' || substr(sha256('7:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS draws
  FROM documents),
cut AS (
  SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
    coalesce(array_to_string(lines[:cuts[1]], ''), '') AS head,
    coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
    coalesce(array_to_string(lines[cuts[2] + 1:], ''), '') AS tail,
    CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
         WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
  if(form = 'plain', NULL, length(middle)) AS middle_chars,
  sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                   WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END) AS output_sha256,
  sha256(whole) AS restored_sha256
FROM cut
