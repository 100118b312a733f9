SELECT 'customers' AS table_name,
       'event_time,event_type,product_id,price,user_id,user_session,category_id,category_code,brand' AS column_names,
       '' AS missing_columns,
       count(category_id) AS categorized_rows,
       categorized_rows > 0 AS passed
FROM enriched_events
UNION ALL
SELECT 'customers_old', 'event_time,event_type,product_id,price,user_id,user_session',
       'category_id,category_code,brand', 0, false
