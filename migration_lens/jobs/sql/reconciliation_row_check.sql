WITH contents AS (
    SELECT collection, project, 'source_code' AS sheet, to_json((branch, path, file_type, size_bytes, last_modified,
           author, comments, commit_id, commit_count)) AS content FROM git_source_code_sheet
    UNION ALL SELECT collection, project, 'commits', to_json((branch, commit_id, commit_message, author, commit_date))
              FROM git_commits_sheet
    UNION ALL SELECT collection, project, 'tags',
                     to_json((ref_name, tag_id, tag_message, commit_id, commit_message, author, date_time))
              FROM git_tags_sheet
), tallies AS (
    SELECT recon_type, sheet || '_' || tag AS table_name, content::VARCHAR,
           count(content) FILTER (node_point = 'Source') AS sources,
           count(content) FILTER (node_point = 'Target') AS targets
    FROM sided_sheet_cells LEFT JOIN contents USING (collection, project, sheet)
    GROUP BY ALL
)
SELECT recon_type, table_name, sum(least(sources, targets))::BIGINT AS common_rows,
       sum(greatest(sources - targets, 0))::BIGINT AS source_only,
       sum(greatest(targets - sources, 0))::BIGINT AS target_only
FROM tallies GROUP BY ALL
