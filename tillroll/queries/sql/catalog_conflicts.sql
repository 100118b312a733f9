SELECT product_id,
       count(*) AS row_count,
       count(DISTINCT (category_id, category_code, brand)) AS variants,
       count(DISTINCT category_id) AS category_ids,
       count(DISTINCT category_code) AS category_codes,
       count(DISTINCT brand) AS brands,
       if(greatest(category_ids, category_codes, brands) > 1, 'conflict', 'sparse') AS kind
FROM item_catalog
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING variants > 1
