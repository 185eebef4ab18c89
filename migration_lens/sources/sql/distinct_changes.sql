SELECT DISTINCT *, [changeset_id, ordinal] AS place,
       coalesce(list_contains([trimmed{kind} FOR kind IN string_split(change_type, ',')], 'delete'), false) AS removal
FROM tfvc_changes
