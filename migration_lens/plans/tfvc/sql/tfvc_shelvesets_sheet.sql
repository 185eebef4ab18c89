SELECT collection, id, split_part(id, ';', 1) AS shelveset_name,
       CASE WHEN contains(id, ';') THEN substr(id, strpos(id, ';') + 1) END AS shelveset_id,
       text{element -> '$.owner.displayName'} AS author, text{element -> 'createdDate'} AS created_date,
       coalesce(text{element -> 'comment'}, 'No comment') AS comment
FROM (SELECT *, text{element -> 'id'} AS id FROM listed WHERE resource = 'shelvesets')
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY collection, id ORDER BY place) = 1
