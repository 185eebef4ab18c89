SELECT collection, project, sheet_name{string_split(branch_path, '/')[-1]} AS sheet_name,
       count(*) AS branch_count, list(branch_path ORDER BY branch_path) AS branch_paths
FROM listed_branches WHERE branch_path IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
