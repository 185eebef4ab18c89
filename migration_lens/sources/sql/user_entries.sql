SELECT source_user, arg_min(target_user, row_id) AS mapped_user
FROM accepted_rows WHERE form = 'user_map' GROUP BY ALL
