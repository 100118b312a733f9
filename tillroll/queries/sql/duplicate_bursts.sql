SELECT event_type, product_id, price, user_id, user_session, first_time,
       max(event_time) AS last_time, count(*) AS row_count
FROM (
    SELECT *,
           max(event_time) FILTER (gap IS NULL OR gap > 1000000) OVER (
               PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time
           ) AS first_time
    FROM event_gaps
    WHERE event_time IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
