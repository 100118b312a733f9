SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day,
       count(*) AS row_count,
       count(*) FILTER (delay IS NULL) AS untimed_rows,
       count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay BETWEEN 0 AND 3600000000) AS hour_rows,
       count(*) FILTER (delay BETWEEN 3600000001 AND 86400000000) AS day_rows,
       count(*) FILTER (delay > 86400000000) AS later_rows,
       count(*) FILTER (resent) AS resent_rows
FROM (
    SELECT received_at,
           epoch_us(received_at) - epoch_us(event_time) AS delay,
           bool_or(received_at IS NULL) OVER (
               PARTITION BY event_time, event_type, product_id, price, user_id, user_session
           ) AS resent
    FROM (SELECT * FROM event_arrivals UNION ALL SELECT *, NULL FROM all_events)
)
WHERE received_at IS NOT NULL
GROUP BY received_day
