WITH sheets AS (
    SELECT 'source_code' AS sheet, COLUMNS(*)::VARCHAR FROM git_source_code_sheet
    UNION ALL BY NAME SELECT 'commits' AS sheet, COLUMNS(*)::VARCHAR FROM git_commits_sheet
    UNION ALL BY NAME SELECT 'tags' AS sheet, COLUMNS(*)::VARCHAR FROM git_tags_sheet
), filled AS (
    UNPIVOT sheets ON COLUMNS(* EXCLUDE (sheet, collection, project, repo)) INTO NAME column_name VALUE content
), tallies AS (
    SELECT recon_type, sheet || '_' || tag AS table_name, column_name, content,
           count(*) FILTER (node_point = 'Source') AS sources, count(*) FILTER (node_point = 'Target') AS targets
    FROM sided_sheet_cells JOIN filled USING (collection, project, sheet)
    GROUP BY ALL
)
SELECT recon_type, table_name, column_name,
       sum(sources)::BIGINT AS source_values, sum(targets)::BIGINT AS target_values,
       CASE WHEN sum(targets) = 0 THEN 'source only' WHEN sum(sources) = 0 THEN 'target only'
            WHEN bool_and(sources = targets) THEN 'same' ELSE 'different' END AS finding
FROM tallies GROUP BY ALL
