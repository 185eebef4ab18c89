WITH loads AS (
    SELECT *, unnest([sheet_1, sheet_2, sheet_3, sheet_4]) AS sheet FROM accepted_rows WHERE form = 'recon_phase1'
), sizes AS (
    SELECT collection, project AS project_name, 'source_code' AS sheet,
           count(*) AS size FROM git_source_code_sheet GROUP BY ALL
    UNION ALL SELECT collection, project, 'commits', count(*) FROM git_commits_sheet GROUP BY ALL
    UNION ALL SELECT collection, project, 'tags', count(*) FROM git_tags_sheet GROUP BY ALL
)
SELECT recon_type, node_point, sheet || '_' || tag AS table_name, count(*) AS loads,
       coalesce(sum(size), 0)::BIGINT AS row_count
FROM loads LEFT JOIN sizes USING (collection, project_name, sheet)
WHERE sheet IN ('source_code', 'commits', 'tags')
GROUP BY ALL
