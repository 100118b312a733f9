SELECT * FROM kept_events LEFT JOIN unique_items USING (product_id)
