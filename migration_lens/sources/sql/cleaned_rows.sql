-- Form rows with cleaned cells and the required cells that they lack.
WITH cleaned AS (
    SELECT row_id, form,
           nullif(rtrim(trimmed{COLUMNS('_url$')}, '/'), ''),
           nullif(trimmed{COLUMNS(* EXCLUDE (row_id, form, server_url, target_url))}, '')
    FROM form_rows
), forms(form, required) AS (
    VALUES ('collection_scope', ['server_url']),
           ('git_scope', ['server_url']),
           ('tfvc_scope', ['server_url']),
           ('workitem_scope', ['server_url']),
           ('git_migration', ['server_url', 'project_name', 'target_url', 'repo_name']),
           ('tfvc_migration', ['server_url', 'project_name', 'target_url']),
           ('workitem_migration', ['server_url', 'project_name', 'target_url']),
           ('recon_phase1', ['server_url', 'project_name', 'recon_type', 'node_point', 'tag']),
           ('recon_phase2', ['server_url', 'project_name', 'target_url', 'target_project', 'recon_type', 'tag']),
           ('user_map', ['source_user', 'target_user'])
)
SELECT cleaned.*,
       last_segment{server_url} AS collection,
       last_segment{target_url} AS target_collection,
       list_sort([cell FOR cell IN required IF (to_json(cleaned) ->> cell) IS NULL]) AS missing
FROM cleaned LEFT JOIN forms USING (form)
