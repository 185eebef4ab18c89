SELECT recon_type, node_point, regexp_extract(table_name, '^(source_code|commits|tags)_', 1) AS sheet,
       count(*) AS table_count, sum(row_count)::BIGINT AS row_count
FROM reconciliation_load_job GROUP BY ALL
