SELECT * FROM current_items
