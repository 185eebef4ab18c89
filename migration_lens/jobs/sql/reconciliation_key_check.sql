WITH sheets AS (
    SELECT 'source_code' AS sheet, [branch, path] AS row_key, COLUMNS(*)::VARCHAR FROM git_source_code_sheet
    UNION ALL BY NAME SELECT 'commits' AS sheet, [branch, commit_id] AS row_key, COLUMNS(*)::VARCHAR
                      FROM git_commits_sheet
    UNION ALL BY NAME SELECT 'tags' AS sheet, [ref_name] AS row_key, COLUMNS(*)::VARCHAR FROM git_tags_sheet
), staged AS (
    SELECT sheet || '_' || tag AS table_name, * EXCLUDE (sheet, tag, collection, project, repo)
    FROM sided_sheet_cells JOIN sheets USING (collection, project, sheet)
), counted AS (
    SELECT recon_type, table_name, row_key, count(*) FILTER (node_point = 'Source') AS source_rows,
           count(*) FILTER (node_point = 'Target') AS target_rows
    FROM staged GROUP BY ALL
), filled AS (
    UNPIVOT staged ON COLUMNS(* EXCLUDE (recon_type, table_name, node_point, row_key))
    INTO NAME column_name VALUE content
), uneven AS (
    SELECT DISTINCT recon_type, table_name, row_key, column_name FROM filled
    GROUP BY recon_type, table_name, row_key, column_name, content HAVING sum(IF(node_point = 'Source', 1, -1)) != 0
), changed AS (
    SELECT recon_type, table_name, row_key, string_agg(column_name, ', ' ORDER BY column_name) AS names
    FROM uneven GROUP BY ALL
)
SELECT recon_type, table_name, to_json(row_key)::VARCHAR AS row_key, source_rows, target_rows,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
            WHEN source_rows != target_rows THEN 'other count' ELSE 'changed' END AS finding,
       IF(source_rows = target_rows, names, NULL) AS changed_columns
FROM counted LEFT JOIN changed USING (recon_type, table_name, row_key)
WHERE source_rows != target_rows OR names IS NOT NULL
