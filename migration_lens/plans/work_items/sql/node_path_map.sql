SELECT collection, project, kind, source_path,
       array_to_string(CASE WHEN levels[2] = 'Legacy' THEN [target_project, 'Archive'] || levels[3:]
                            WHEN kind = 'iteration' AND len(levels) > 1
                                AND regexp_full_match(levels[-1], 'Sprint [0-9]+')
                                THEN [target_project, 'Sprints', substr(levels[-1], 8)]
                            ELSE [target_project] || levels[2:] END, '\') AS target_path,
       kind = 'iteration' OR coalesce(levels[2] = 'Team 1', false) AS included
FROM (SELECT *, string_split(source_path, '\') AS levels FROM used_node_paths)
