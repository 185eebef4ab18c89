WITH selected AS (
    SELECT *, fields['System.State'] AS old_state,
           [trimmed{tag} FOR tag IN string_split(coalesce(fields['System.Tags'], ''), ';') || [
               'OriginalState:' || nullif(fields['System.State'], ''),
               'BV:' || nullif(fields['Microsoft.VSTS.Common.BusinessValue'], '')
           ]] AS offered
    FROM editable_items WHERE marker = '' AND coalesce(fields['Microsoft.VSTS.Common.ClosedDate'], '') = ''
)
SELECT collection, id, rev + 1 AS new_rev,
       CASE WHEN old_state IN ('Approved', 'To Do') THEN 'New'
           WHEN old_state IN ('Committed', 'In Progress') THEN 'Active'
            WHEN old_state = 'Done' THEN 'Closed' ELSE old_state END AS state,
       coalesce(fields['Microsoft.VSTS.Common.BacklogPriority'], fields['Microsoft.VSTS.Common.StackRank'])
           AS stack_rank,
       fields['Microsoft.VSTS.Scheduling.Effort'] AS story_points,
       coalesce(array_to_string([tag FOR tag, n IN offered IF tag <> '' AND list_position(offered, tag) = n], '; '),
           '') AS tags
FROM selected
