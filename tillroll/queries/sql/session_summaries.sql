SELECT user_session,
       min(event_time) AS first_time,
       max(event_time) AS last_time,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT product_id) AS product_count,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'remove_from_cart') AS removal_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(20, 2) AS revenue
FROM clean_events
WHERE user_session IS NOT NULL
GROUP BY user_session
