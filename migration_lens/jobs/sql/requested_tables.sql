-- The staged tables that each phase 2 row finds.
SELECT f.row_id, f.tag, t.*
FROM accepted_rows f JOIN reconciliation_load_job t ON t.recon_type = f.recon_type AND contains(t.table_name, f.tag)
WHERE f.form = 'recon_phase2' AND t.node_point IN ('Source', 'Target')
