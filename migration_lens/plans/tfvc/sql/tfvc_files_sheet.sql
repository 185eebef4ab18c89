SELECT collection, project, is_root, branch_path, path AS file_path,
       coalesce(array_to_string(string_split(path, '/')[3:-2], '/'), '') AS project_folder,
       last_segment{path} AS file_name, if(folder, 'Folder', 'File') AS file_type, size AS size_bytes,
       coalesce(created_date, 'N/A') AS last_modified, coalesce(author.display_name, 'N/A') AS author,
       coalesce(comment, 'No comment') AS comment, changeset_id
FROM sliced_items
LEFT JOIN (SELECT collection, path,
    max(changeset_id) AS changeset_id FROM tfvc_changes GROUP BY ALL) USING (collection, path)
LEFT JOIN seen_changesets USING (collection, project, changeset_id)
WHERE path <> '$/' || project
