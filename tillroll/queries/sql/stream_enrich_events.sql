SELECT * FROM event_arrivals LEFT JOIN unique_items USING (product_id)
