WITH RECURSIVE moves AS (
    SELECT collection, changeset_id, ordinal, path, source_path, place FROM distinct_changes WHERE source_path <> ''
), linked AS (
    SELECT *, (SELECT max(e.place) FROM moves e
               WHERE e.collection = m.collection AND e.path = m.source_path AND e.place < m.place) AS predecessor
    FROM moves m
), traced AS (
    SELECT collection, changeset_id, ordinal, path, source_path AS origin_path, changeset_id AS origin_changeset_id,
           1 AS hops
    FROM linked WHERE predecessor IS NULL
    UNION ALL
    SELECT m.collection, m.changeset_id, m.ordinal, m.path, origin_path, origin_changeset_id, hops + 1
    FROM traced t JOIN linked m ON m.collection = t.collection AND m.predecessor = [t.changeset_id, t.ordinal]
)
SELECT * FROM traced
