SELECT * FROM item_links l WHERE EXISTS (FROM current_items i WHERE i.collection = l.collection AND i.id = l.linked_id)
