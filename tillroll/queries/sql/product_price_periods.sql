WITH instants AS (
    SELECT product_id, event_time, min(price) AS price
    FROM all_events
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY product_id ORDER BY event_time)
           - row_number() OVER (PARTITION BY product_id, price ORDER BY event_time) AS island
    FROM instants
)
SELECT product_id, min(event_time) AS first_time, max(event_time) AS last_time, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY min(event_time)) AS previous_price
FROM islands
GROUP BY product_id, price, island
