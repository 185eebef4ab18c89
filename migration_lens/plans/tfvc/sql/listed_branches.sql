SELECT DISTINCT collection, project, nullif(text{element -> 'path'}, '') AS branch_path
FROM listed WHERE resource = 'tfvc_branches' AND project IS NOT NULL
