SELECT collection, project, relative_path, target_path, version,
       if(on_target, 'not at version', 'not in target') AS reason
FROM replayed_paths WHERE version IS NOT NULL AND NOT on_target_at_version
