SELECT * FROM unique_items
