SELECT collection, path, changeset_id, removal AS deleted,
       if(removal, NULL, octet_length(content)) AS size_bytes, if(removal, NULL, sha256(content)) AS sha256
FROM distinct_changes WHERE removal OR content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection, path ORDER BY place DESC) = 1
