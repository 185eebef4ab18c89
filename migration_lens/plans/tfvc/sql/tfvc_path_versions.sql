WITH kept AS (
    SELECT * FROM distinct_changes WHERE removal OR content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY collection, path, changeset_id ORDER BY ordinal DESC) = 1
), turns AS (
    SELECT * FROM kept
    WINDOW history AS (PARTITION BY collection, path ORDER BY changeset_id)
    QUALIFY removal OR coalesce(lag(removal) OVER history, true) OR lag(content) OVER history <> content
), ranged AS (
    SELECT *, lead(changeset_id) OVER (PARTITION BY collection, path ORDER BY changeset_id) AS valid_to FROM turns
)
SELECT collection, path, changeset_id AS valid_from, valid_to,
       (row_number() OVER (PARTITION BY collection, path ORDER BY changeset_id))::INT AS version_no,
       octet_length(content) AS size_bytes
FROM ranged WHERE NOT removal
