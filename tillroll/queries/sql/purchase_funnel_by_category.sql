WITH pairs AS (
    SELECT user_session, product_id,
           min(event_time) FILTER (event_type = 'view') AS first_view,
           list(event_time) FILTER (event_type = 'cart') AS carts,
           max(event_time) FILTER (event_type = 'purchase') AS last_purchase
    FROM clean_events
    WHERE user_session IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT category_id,
       count(*) AS viewed,
       count(first_cart) AS carted,
       count(*) FILTER (last_purchase >= first_cart) AS purchased,
       purchased / viewed AS conversion
FROM (SELECT *, list_min([cart FOR cart IN carts IF cart >= first_view]) AS first_cart FROM pairs)
LEFT JOIN unique_items USING (product_id)
WHERE first_view IS NOT NULL
GROUP BY category_id
