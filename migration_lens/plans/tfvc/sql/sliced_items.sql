SELECT collection, project, is_root, branch_path, path, folder, size
FROM slices s JOIN seen_tfvc_items i USING (collection, project)
WHERE CASE WHEN NOT is_root THEN starts_with(path, branch_path)
           ELSE NOT EXISTS (FROM slices b WHERE NOT b.is_root AND b.collection = i.collection AND b.project = i.project
                                            AND starts_with(i.path, b.branch_path)) END
