SELECT * FROM (
    SELECT recon_type, node_point, tag, collection, project_name AS project,
           unnest([sheet_1, sheet_2, sheet_3, sheet_4]) AS sheet
    FROM accepted_rows WHERE form = 'recon_phase1' AND node_point IN ('Source', 'Target')
) WHERE sheet IN ('source_code', 'commits', 'tags')
