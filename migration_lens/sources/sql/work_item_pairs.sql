SELECT collection, project, target_collection, target_project, server_url, target_url
FROM pairs WHERE form = 'workitem_migration'
