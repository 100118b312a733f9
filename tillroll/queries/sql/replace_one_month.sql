SELECT *
FROM (
    SELECT * EXCLUDE (source_table, source_month) FROM sourced_events WHERE source_table <> 'events_2022_dec'
    UNION
    SELECT event_time, event_type, product_id, price, user_id, user_session
    FROM good_lines
    WHERE file_path = 'customer/data_2022_dec.csv'
)
WHERE event_time IS NOT NULL
QUALIFY count(*) OVER (
    PARTITION BY event_type, product_id, price, user_id, user_session
    ORDER BY epoch_us(event_time) RANGE 1000000 PRECEDING
) = 1
