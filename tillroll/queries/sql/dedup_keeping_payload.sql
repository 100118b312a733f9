SELECT * EXCLUDE (prev_event_time)
FROM (
    SELECT *,
           lag(event_time) OVER (
               PARTITION BY event_type, product_id, price, user_id, user_session
               ORDER BY event_time NULLS LAST, received_at
           ) AS prev_event_time
    FROM event_arrivals
)
WHERE prev_event_time IS NULL OR epoch_us(event_time) - epoch_us(prev_event_time) > 1000000
