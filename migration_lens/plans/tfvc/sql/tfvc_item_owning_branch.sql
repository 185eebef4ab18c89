SELECT i.collection, i.project, path, arg_max(branch_path, length(branch_path)) AS branch_path,
       ltrim(substr(path, max(length(branch_path)) + 1), '/') AS relative_path, count(branch_path)::INT AS branch_count
FROM seen_tfvc_items i
LEFT JOIN listed_branches b
  ON b.collection = i.collection AND b.project = i.project
      AND (path = branch_path OR starts_with(path, branch_path || '/'))
GROUP BY i.collection, i.project, path
