SELECT user_id, first_time, max(event_time) AS last_time, count(*) AS event_rows,
       count(*) FILTER (event_type = 'purchase') AS purchase_rows
FROM (
    SELECT *, max(event_time) FILTER (recent_rows = 0) OVER (PARTITION BY user_id ORDER BY event_time) AS first_time
    FROM (
        SELECT *,
               count(*) OVER (
                   PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING
               ) AS recent_rows
        FROM timely_arrivals
        WHERE user_id IS NOT NULL
    )
)
GROUP BY user_id, first_time
