SELECT DISTINCT ON (collection, id, rev) * FROM work_item_revisions
