SELECT recon_type, node_point, table_name, dropped, if(dropped, NULL, row_count) AS rows_left
FROM (
    SELECT *, EXISTS (FROM requested_tables r WHERE r.recon_type = t.recon_type AND r.node_point = t.node_point
                                                AND r.table_name = t.table_name) AS dropped
    FROM reconciliation_load_job t
)
