WITH items AS (
    SELECT collection, project, fields, map(map_keys(fields),
        [left(regexp_replace(v, '[^ -~\t\r\n]', '', 'g'), 1000000) FOR v IN map_values(fields)]) AS clean
    FROM work_item_pairs JOIN current_items USING (collection, project)
), tried AS (
    SELECT collection, project, unnest([
        {rule: 'clean', kind: 'clean', acts: map_values(clean) IS DISTINCT FROM map_values(fields)},
        ('type_map.User Story', 'type', clean['System.WorkItemType'] = 'User Story'),
        ('field_maps[0]', 'value_map', clean['System.State'] IN ('Active', 'Resolved', 'Closed')),
        ('field_maps[1]', 'copy', nullif(clean['Microsoft.VSTS.Common.StackRank'],
                                         clean['Microsoft.VSTS.Common.BacklogPriority']) IS NOT NULL),
        ('field_maps[2]', 'to_tag', clean['System.State'] <> ''),
        ('field_maps[3]', 'path_to_tags',
         regexp_matches(array_to_string(string_split(clean['System.AreaPath'], '\')[4:], ''), '\S')),
        ('field_maps[4]', 'skip', map_contains(clean, 'Custom.ReflectedWorkItemId')),
        ('areas.rules[0]', 'area', string_split(clean['System.AreaPath'], '\')[2] = 'Legacy'),
        ('iterations.rules[0]', 'iteration', regexp_matches(clean['System.IterationPath'], '\\Sprint [0-9]+$'))
    ], recursive := true)
    FROM items
)
SELECT rule, kind, count(*) FILTER (acts) AS item_count,
       count(DISTINCT (collection, project)) FILTER (acts) AS project_count
FROM tried GROUP BY ALL
