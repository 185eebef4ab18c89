SELECT collection, id, field, source_user, coalesce(mapped_user, source_user) AS target_user,
       mapped_user IS NOT NULL AS mapped
FROM (
    SELECT *, display_name{value} AS source_user FROM field_values
    WHERE field IN ('System.AssignedTo', 'System.ChangedBy', 'System.CreatedBy', 'Microsoft.VSTS.Common.ActivatedBy',
                    'Microsoft.VSTS.Common.ResolvedBy', 'Microsoft.VSTS.Common.ClosedBy')
)
LEFT JOIN user_entries USING (source_user)
WHERE source_user <> ''
