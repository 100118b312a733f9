SELECT c.* EXCLUDE (updated_at),
       CASE
           WHEN u.product_id IS NULL THEN 'inserted'
           WHEN (c.category_id, c.category_code, c.brand) IS DISTINCT FROM (u.category_id, u.category_code, u.brand)
               THEN 'updated'
           ELSE 'unchanged'
       END AS outcome
FROM current_items c LEFT JOIN unique_items u ON c.product_id = u.product_id
