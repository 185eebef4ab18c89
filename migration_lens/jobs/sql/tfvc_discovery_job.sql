SELECT collection, project,
       (SELECT count(*) FROM tfvc_summary_sheet t WHERE t.collection = s.collection AND t.project = s.project)
           AS summary_rows,
       (SELECT count(*) FROM tfvc_files_sheet t WHERE t.collection = s.collection AND t.project = s.project)
           AS file_rows,
       (SELECT count(*) FROM tfvc_changesets_sheet t WHERE t.collection = s.collection AND t.project = s.project)
           AS changeset_rows,
       (SELECT count(*) FROM tfvc_shelvesets_sheet t WHERE t.collection = s.collection) AS shelveset_rows,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM tfvc_files_sheet t
        WHERE t.collection = s.collection AND t.project = s.project) AS total_bytes
FROM project_scope s
WHERE form = 'tfvc_scope' AND project IS NOT NULL
