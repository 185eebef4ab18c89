WITH urls AS (
    SELECT url, regexp_replace(url, '^https?://', '') AS bare_url, count(*) AS mentions
    FROM (SELECT unnest([server_url, target_url]) AS url FROM cleaned_rows)
    WHERE url IS NOT NULL GROUP BY ALL
)
SELECT url, bare_url, string_split(bare_url, '/')[1] AS host, string_split(bare_url, '/')[2] AS first_segment,
       CASE WHEN contains(url, '/') THEN regexp_replace(url, '/[^/]*$', '') END AS instance,
       last_segment{url} AS collection,
       CASE WHEN contains(url, 'hosted.example') THEN 'organization' ELSE 'collection' END AS kind,
       mentions
FROM urls
