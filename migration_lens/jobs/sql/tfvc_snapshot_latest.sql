WITH written AS (
    SELECT * FROM distinct_changes WHERE content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY collection, path ORDER BY place DESC) = 1
)
SELECT collection, path, changeset_id, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM written w
WHERE NOT EXISTS (FROM distinct_changes r WHERE r.removal AND r.collection = w.collection AND r.place >= w.place
                                            AND starts_with(w.path || '/', r.path || '/'))
