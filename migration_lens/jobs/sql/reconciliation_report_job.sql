SELECT row_id, collection AS source_collection, project_name AS source_project,
       max(source_count) FILTER (base_name = 'commits') AS source_git_commits_count,
       max(source_count) FILTER (base_name = 'source_code') AS source_git_source_code_count,
       max(source_count) FILTER (base_name = 'tags') AS source_git_tags_count,
       target_collection AS target_organization, target_project,
       max(target_count) FILTER (base_name = 'commits') AS target_git_commits_count,
       max(target_count) FILTER (base_name = 'source_code') AS target_git_source_code_count,
       max(target_count) FILTER (base_name = 'tags') AS target_git_tags_count,
       CASE WHEN count(matched) = 0 THEN 'EMPTY' WHEN bool_and(matched) THEN 'MATCHED' ELSE 'NOT MATCHED' END AS status,
       '' AS reconciliation_remarks, '' AS customer_verification
FROM accepted_rows LEFT JOIN reconciliation_table_counts USING (row_id)
WHERE form = 'recon_phase2'
GROUP BY ALL
