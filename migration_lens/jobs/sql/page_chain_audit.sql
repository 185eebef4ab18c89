WITH RECURSIVE steps AS (
    SELECT [collection, project, resource] AS listing, page_id, nullif(page_token, '') AS sent,
           nullif(next_token, '') AS received
    FROM good_pages
), reached AS (
    SELECT * FROM steps WHERE sent IS NULL
    UNION
    SELECT s.* FROM reached r JOIN steps s ON s.listing IS NOT DISTINCT FROM r.listing AND s.sent = r.received
), findings AS (
    SELECT [collection, project, resource] AS listing, 'listing' AS finding FROM api_pages
    UNION ALL SELECT listing, if(page_id IN (SELECT page_id FROM reached), 'reached', 'stranded') FROM steps
    UNION ALL SELECT listing, 'open'
              FROM (SELECT listing, received FROM reached WHERE received IS NOT NULL EXCEPT SELECT listing,
                  sent FROM steps)
)
SELECT listing[1] AS collection, listing[2] AS project, listing[3] AS resource,
       count(*) FILTER (finding = 'reached') AS reached_pages,
       count(*) FILTER (finding = 'stranded') AS stranded_pages,
       count(*) FILTER (finding = 'open') AS open_tokens,
       reached_pages > 0 AND stranded_pages = 0 AND open_tokens = 0 AS complete
FROM findings GROUP BY listing
