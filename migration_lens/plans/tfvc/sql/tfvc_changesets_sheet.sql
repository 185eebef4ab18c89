SELECT collection, project, changeset_id, author.display_name AS author, created_date AS time_date,
       coalesce(comment, 'No comment') AS comment,
       row_number() OVER (PARTITION BY collection, project ORDER BY changeset_id DESC) AS recency
FROM seen_changesets
