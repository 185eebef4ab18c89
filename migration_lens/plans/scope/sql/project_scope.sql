WITH requests AS (
    SELECT f.form, f.collection, coalesce(f.project_name, p.name) AS requested_name, f.row_id, p.place
    FROM accepted_rows f
    LEFT JOIN listed p
      ON f.project_name IS NULL AND p.collection = f.collection AND p.resource = 'projects' AND p.name <> ''
    WHERE f.form IN ('tfvc_scope', 'workitem_scope')
)
SELECT form, collection, requested_name,
       (SELECT arg_min(name, p.place) FROM listed p
        WHERE resource = 'projects' AND p.collection = r.collection AND lower(name) = lower(requested_name)) AS project,
       row_id AS first_row_id
FROM requests r
WHERE requested_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY form, collection, lower(requested_name) ORDER BY row_id, place) = 1
