SELECT * FROM clean_with_arrivals LEFT JOIN unique_items USING (product_id)
