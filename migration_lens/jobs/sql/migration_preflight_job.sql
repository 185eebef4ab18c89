WITH wanted AS (
    SELECT row_id, target_collection, coalesce(target_project, project_name) AS target_project, process_name
    FROM accepted_rows JOIN project_process_job USING (row_id)
)
SELECT *,
       CASE WHEN process_name IS NULL THEN 'skip'
            WHEN EXISTS (FROM listed WHERE resource = 'processes' AND collection = target_collection
                AND name = process_name)
              OR EXISTS (FROM wanted e WHERE e.row_id < w.row_id AND e.target_collection = w.target_collection
                                         AND e.process_name = w.process_name) THEN 'exists'
            ELSE 'migrate' END AS process_action,
       CASE WHEN process_name IS NULL THEN 'skip'
            WHEN EXISTS (FROM listed WHERE resource = 'projects' AND collection = target_collection
                AND name = target_project)
              OR EXISTS (FROM wanted e WHERE e.row_id < w.row_id AND e.target_collection = w.target_collection
                                         AND e.target_project = w.target_project AND e.process_name IS NOT NULL)
                                             THEN 'exists'
            ELSE 'create' END AS project_action,
       (SELECT arg_min_null(text{element -> 'typeId'}, place) FROM listed
        WHERE resource = 'processes' AND collection = target_collection AND name = process_name) AS template_id
FROM wanted w
