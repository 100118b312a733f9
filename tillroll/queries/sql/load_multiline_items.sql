SELECT product_id, category_id, category_code, brand, description
FROM good_lines
WHERE file_path = 'item/item_details.csv'
