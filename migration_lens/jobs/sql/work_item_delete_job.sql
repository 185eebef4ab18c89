WITH items AS (
    SELECT collection, project, id,
           coalesce(fields['System.WorkItemType'] NOT IN ('Test Suite', 'Test Plan'), false) AS deleted,
           (SELECT count(DISTINCT rev) FROM work_items w WHERE (w.collection, w.id) = (i.collection, i.id)) AS states,
           (SELECT count(DISTINCT rev) FROM work_item_revisions r
            WHERE (r.collection, r.id) = (i.collection, i.id)) AS revisions,
           (SELECT count(DISTINCT ordinal) FROM work_item_comments c
            WHERE (c.collection, work_item_id) = (i.collection, i.id)) AS comments
    FROM current_items i
    WHERE EXISTS (FROM work_item_pairs WHERE target_collection = i.collection AND target_project = i.project)
)
SELECT collection, project, id, deleted, if(deleted, revisions, 0) AS revisions_removed,
       if(deleted, comments, 0) AS comments_removed, if(deleted, 0, states + revisions + comments) AS rows_left
FROM items
