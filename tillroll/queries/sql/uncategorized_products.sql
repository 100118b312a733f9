SELECT e.product_id,
       CASE
           WHEN e.product_id IS NULL THEN 'no_product'
           WHEN i.product_id IS NULL THEN 'not_listed'
           ELSE 'no_category'
       END AS reason,
       count(*) AS event_rows,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(20, 2) AS purchase_total
FROM all_events e LEFT JOIN unique_items i ON e.product_id = i.product_id
WHERE category_id IS NULL
GROUP BY ALL
