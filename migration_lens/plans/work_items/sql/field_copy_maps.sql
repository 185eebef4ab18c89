SELECT collection, id,
       coalesce(fields['Microsoft.VSTS.Common.BacklogPriority'], fields['Microsoft.VSTS.Common.StackRank'])
           AS stack_rank,
       fields['Microsoft.VSTS.Common.StackRank'] AS old_rank,
       fields['Microsoft.VSTS.Scheduling.Effort'] AS story_points,
       fields['System.Description'] AS description2,
       CASE WHEN fields['System.WorkItemType'] = 'Bug' THEN coalesce(fields['Microsoft.VSTS.Common.Priority'], '2') END
           AS urgency,
       list_sort([name FOR name IN map_keys(fields) IF name <> 'Custom.ReflectedWorkItemId']) AS kept_fields
FROM current_items
