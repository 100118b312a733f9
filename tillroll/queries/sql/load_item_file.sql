SELECT product_id, category_id, category_code, brand
FROM good_lines ANTI JOIN refused_files USING (file_path)
WHERE file_path = 'item/item.csv'
