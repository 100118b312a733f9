SELECT product_id,
       price,
       count(*) AS row_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_rows,
       first_value(if(price > 0, price, NULL)) OVER (
           PARTITION BY product_id ORDER BY price > 0 DESC, count(*) DESC, price
       ) AS usual_price,
       CASE
           WHEN price <= 0 THEN 'not_positive'
           WHEN price > usual_price * 10 THEN 'too_high'
           WHEN price * 10 < usual_price THEN 'too_low'
       END AS reason
FROM all_events
WHERE product_id IS NOT NULL AND price IS NOT NULL
GROUP BY product_id, price
QUALIFY reason IS NOT NULL
