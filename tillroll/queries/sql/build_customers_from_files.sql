WITH loaded_files AS (
    SELECT file_path
    FROM csv_files ANTI JOIN refused_files USING (file_path)
    WHERE file_path IN (
        'customer/data_2022_oct.csv', 'customer/data_2022_nov.csv', 'customer/data_2022_dec.csv',
        'customer/data_2023_jan.csv', 'item/item.csv'
    )
),
kept AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session
    FROM good_lines SEMI JOIN loaded_files USING (file_path)
    WHERE holds_events
    WINDOW same_event AS (
        PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time NULLS LAST, line_id
    )
    QUALIFY lag(event_time) OVER same_event IS NULL
        OR epoch_us(event_time) - epoch_us(lag(event_time) OVER same_event) > 1000000
),
items AS (
    SELECT DISTINCT ON (product_id) product_id, category_id, category_code, brand
    FROM good_lines
    WHERE file_path = 'item/item.csv'
    ORDER BY category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST
)
SELECT * FROM kept LEFT JOIN items USING (product_id) WHERE (SELECT count(*) FROM loaded_files) = 5
