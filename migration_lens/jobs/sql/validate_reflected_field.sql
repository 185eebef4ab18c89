WITH types AS (
    SELECT collection AS target_collection, project AS target_project, coalesce(name, '') AS type,
           NOT list_contains(json_extract_string(element, '$.fields[*]'), 'Custom.ReflectedWorkItemId') AS lacks
    FROM listed WHERE resource = 'workitem_types'
)
SELECT collection, project, target_collection, target_project, count(DISTINCT type) AS type_count,
       list_sort(list_distinct(list(if(lacks, type, NULL)))) AS lacking_types,
       CASE WHEN count(type) = 0 THEN 'no types' WHEN bool_or(lacks) THEN 'fail' ELSE 'pass' END AS status
FROM work_item_pairs LEFT JOIN types USING (target_collection, target_project)
GROUP BY ALL
