WITH baskets AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS own_baskets
    FROM all_events
    WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_session, product_id
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER AS partner_rank,
       b.product_id AS other_product_id,
       count(*) AS shared_baskets,
       count(*) / a.own_baskets AS confidence
FROM baskets a JOIN baskets b USING (user_session)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, a.own_baskets, b.product_id
QUALIFY partner_rank <= 5
