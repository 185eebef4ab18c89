SELECT collection, project, source_user, target_user, mapped, count(DISTINCT id) AS item_count
FROM user_map JOIN current_items USING (collection, id) JOIN work_item_pairs USING (collection, project)
WHERE NOT EXISTS (FROM listed u WHERE resource = 'users' AND u.collection = target_collection
                                  AND lower(text{element -> 'displayName'}) = lower(target_user))
GROUP BY ALL
