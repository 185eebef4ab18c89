SELECT collection, project, false AS is_root,
       coalesce(branch_path, 'Unnamed Branch') AS branch_path FROM listed_branches
UNION
SELECT collection, project, true,
       '$/' || project FROM good_pages WHERE resource = 'tfvc_branches' AND project IS NOT NULL
