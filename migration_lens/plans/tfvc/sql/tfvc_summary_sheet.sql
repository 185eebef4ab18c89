SELECT collection, project, is_root, branch_path,
       sheet_name{if(is_root, project || ' [root]', string_split(branch_path, '/')[-1])} AS branch_name,
       count(path) AS item_count, count(*) FILTER (NOT folder) AS file_count, count(*) FILTER (folder) AS folder_count
FROM slices LEFT JOIN sliced_items USING (collection, project, is_root, branch_path)
GROUP BY ALL
