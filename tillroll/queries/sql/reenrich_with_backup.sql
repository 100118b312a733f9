SELECT product_id, count(*) AS event_rows,
       e.category_id AS old_category_id, e.category_code AS old_category_code, e.brand AS old_brand,
       i.category_id AS new_category_id, i.category_code AS new_category_code, i.brand AS new_brand
FROM enriched_events e JOIN current_items i USING (product_id)
WHERE (e.category_id, e.category_code, e.brand) IS DISTINCT FROM (i.category_id, i.category_code, i.brand)
GROUP BY ALL
