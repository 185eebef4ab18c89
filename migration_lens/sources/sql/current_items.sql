SELECT * FROM work_items QUALIFY row_number() OVER (PARTITION BY collection, id ORDER BY rev DESC) = 1
