WITH ends AS (
    SELECT l.*, p.target_collection, own.target_id, far.project AS linked_project,
           CASE WHEN far.project = l.project THEN other.target_id END AS target_linked_id
    FROM item_links l
    JOIN work_item_pairs p ON p.collection = l.collection AND p.project = l.project
    JOIN item_copies own ON own.collection = l.collection AND own.id = l.id
    LEFT JOIN current_items far ON far.collection = l.collection AND far.id = l.linked_id
    LEFT JOIN item_copies other ON other.collection = l.collection AND other.id = l.linked_id
)
SELECT collection, id, rel, linked_id, target_id, target_linked_id,
       CASE WHEN linked_project IS NULL THEN 'dangling' WHEN linked_project <> project THEN 'cross project'
            WHEN target_linked_id IS NULL THEN 'waiting'
            WHEN EXISTS (FROM item_links t WHERE t.collection = target_collection AND t.id = target_id
                                             AND t.rel = e.rel AND t.linked_id = target_linked_id) THEN 'exists'
            ELSE 'create' END AS status
FROM ends e
