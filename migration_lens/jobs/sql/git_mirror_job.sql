SELECT collection, project, repo, name AS ref_name,
       CASE WHEN NOT in_target THEN 'create' WHEN NOT in_source THEN 'delete'
            WHEN source_object_id IS NOT DISTINCT FROM target_object_id THEN 'keep' ELSE 'update' END AS action,
       source_object_id, target_object_id,
       'https://' || regexp_replace(target_url, '^https?://', '') || '/' || target_project || '/_git/' || target_repo
           AS target_remote
FROM paired_refs JOIN pairs USING (row_id)
QUALIFY bool_or(in_source) OVER (PARTITION BY row_id)
