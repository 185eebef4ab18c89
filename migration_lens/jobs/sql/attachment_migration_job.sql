WITH files AS (
    SELECT collection, project, id, position, v.name, size_bytes, status,
           attachment_ids{relation.url}[1] AS attachment_id
    FROM validate_attachments v JOIN item_relations USING (collection, id, position)
)
SELECT collection, id, position, name, size_bytes, attachment_id, target_id, target_attachment_id,
       CASE WHEN attachment_id IS NULL THEN 'bad address' WHEN status <> 'ok' THEN status
            WHEN target_attachment_id IS NULL THEN 'upload' WHEN target_id IS NULL THEN 'waiting'
            WHEN EXISTS (FROM files t WHERE t.collection = target_collection AND t.id = target_id
                                        AND t.attachment_id = lower(target_attachment_id)) THEN 'exists'
            ELSE 'attach' END AS action
FROM files
JOIN work_item_pairs USING (collection, project)
LEFT JOIN stored_uploads USING (collection, project, attachment_id)
LEFT JOIN item_copies USING (collection, id)
