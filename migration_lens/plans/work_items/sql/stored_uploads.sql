SELECT collection, project, lower(attachment_id) AS attachment_id,
       arg_min(target_attachment_id, upload_id) AS target_attachment_id
FROM attachment_uploads JOIN work_item_pairs USING (collection, target_collection, target_project)
WHERE status = 201 AND target_attachment_id <> ''
GROUP BY 1, 2, 3
