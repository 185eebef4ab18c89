WITH named AS (
    SELECT row_id, collection,
           (SELECT arg_min(name, place) FROM listed l
            WHERE resource = 'projects' AND l.collection = f.collection AND lower(name) = lower(project_name))
                AS project
    FROM accepted_rows f WHERE form = 'workitem_migration'
), templated AS (
    SELECT *, (SELECT nullif(arg_min_null(text{element -> 'value'}, place), '') FROM listed l
               WHERE resource = 'properties' AND l.collection = n.collection AND l.project = n.project
                 AND name = 'System.ProcessTemplateType') AS template
    FROM named n
), found AS (
    SELECT *, (SELECT arg_min(name, place) FROM listed l
               WHERE resource = 'processes' AND l.collection = t.collection AND name <> ''
                 AND text{element -> 'typeId'} = template) AS process
    FROM templated t
), typed AS (
    SELECT row_id, collection, project,
           CASE WHEN project IS NULL THEN 'project not found' WHEN template IS NULL THEN 'template not found'
                WHEN process IS NULL THEN 'process not found' ELSE 'found' END AS outcome,
           CASE WHEN process IN ('Basic', 'Agile', 'Scrum', 'CMMI') THEN 'System'
                WHEN process IS NOT NULL THEN 'Inherited/Custom' END AS process_type,
           process || if(process_type = 'System', '-custom-template', '') AS process_name,
           regexp_replace(process_name, '\W', '', 'g') AS kept
    FROM found
)
SELECT * EXCLUDE (kept), if(kept ILIKE 'system%', 'custom_', '') || kept AS reference_name FROM typed
