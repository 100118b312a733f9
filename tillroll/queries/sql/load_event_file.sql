SELECT event_time, event_type, product_id, price, user_id, user_session
FROM good_lines ANTI JOIN refused_files USING (file_path)
WHERE file_path = 'customer/data_2022_oct.csv'
