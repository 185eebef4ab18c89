SELECT DISTINCT collection, project, id, relation.rel, TRY_CAST(last_segment{relation.url} AS BIGINT) AS linked_id
FROM item_relations
WHERE starts_with(relation.rel, 'System.LinkTypes.') AND regexp_matches(relation.url, '/workItems/[0-9]{1,18}$')
