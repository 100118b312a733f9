SELECT product_id,
       count(*) AS carted,
       count(*) FILTER (outcome = 'purchased') AS purchased,
       count(*) FILTER (outcome = 'removed') AS removed,
       count(*) FILTER (outcome = 'abandoned') AS abandoned,
       coalesce(sum(price) FILTER (outcome = 'abandoned'), 0)::DECIMAL(20, 2) AS abandoned_value
FROM (
    SELECT product_id,
           carts.price,
           CASE
               WHEN bool_or(event_type = 'purchase' AND event_time >= first_cart) THEN 'purchased'
               WHEN bool_or(event_type = 'remove_from_cart' AND event_time >= last_cart) THEN 'removed'
               ELSE 'abandoned'
           END AS outcome
    FROM (
        SELECT user_session, product_id,
               min(event_time) AS first_cart, max(event_time) AS last_cart, min(price) AS price
        FROM clean_events
        WHERE event_type = 'cart'
        GROUP BY user_session, product_id
    ) AS carts
    JOIN clean_events USING (user_session, product_id)
    GROUP BY user_session, product_id, carts.price
)
GROUP BY product_id
