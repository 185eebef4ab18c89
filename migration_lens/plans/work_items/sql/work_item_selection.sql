WITH chosen AS (
    SELECT *, unnest([
        CASE WHEN coalesce(fields['Microsoft.VSTS.Common.ClosedDate'], '') = ''
              AND fields['System.WorkItemType']
                  NOT IN ('Test Suite', 'Test Plan', 'Shared Steps', 'Shared Parameter', 'Feedback Request')
                      THEN 'open' END,
        CASE WHEN fields['System.State'] = 'Active' THEN 'active' END,
        CASE WHEN fields['Custom.ReflectedWorkItemId'] <> '' THEN 'reflected' ELSE 'unreflected' END,
        CASE WHEN list_contains([r.rel FOR r IN relations], 'AttachedFile') THEN 'with_attachments' END
    ]) AS selection
    FROM current_items
)
SELECT selection, collection, project, id,
       row_number() OVER (
           PARTITION BY selection, collection, project ORDER BY instant{fields['System.ChangedDate']} DESC NULLS LAST,
           id
       ) AS position
FROM chosen WHERE selection IS NOT NULL
