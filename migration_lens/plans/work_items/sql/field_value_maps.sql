WITH items AS (
    SELECT *, fields['System.WorkItemType'] AS old_type,
           CASE WHEN fields['System.State'] IN ('Approved', 'New', 'To Do') THEN 'New'
                WHEN fields['System.State'] IN ('Committed', 'In Progress') THEN 'Active'
                WHEN fields['System.State'] = 'Done' THEN 'Closed'
                WHEN fields['System.State'] = 'Removed' THEN 'Removed' END AS new_state,
           fields['Microsoft.VSTS.CMMI.Blocked'] = 'Yes' AND fields['Microsoft.VSTS.Common.Priority'] = '1' AS urgent
    FROM current_items
)
SELECT collection, id, coalesce(new_state, 'New') AS state, new_state IS NULL AS state_defaulted,
       if(old_type = 'User Story', 'Product Backlog Item', old_type) AS work_item_type,
       if(urgent, 'Expedite', NULL) AS lane, if(urgent, 'High', NULL) AS risk
FROM items
