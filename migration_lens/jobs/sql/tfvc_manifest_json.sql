SELECT collection, project,
       count(*) FILTER (change_type = 'add') AS adds,
       count(*) FILTER (change_type = 'edit') AS edits,
       count(*) FILTER (change_type = 'delete') AS deletes,
       count(*) FILTER (content_type = 'base64encoded') AS base64_files,
       coalesce(sum(length(content)), 0)::BIGINT AS content_chars,
       'Migrated from source TFVC' AS comment
FROM tfvc_migration_with_deletes_job GROUP BY ALL
