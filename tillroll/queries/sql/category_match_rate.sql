SELECT count(*) AS event_rows,
       count(*) FILTER (product_id IN (SELECT product_id FROM item_catalog)) AS listed_rows,
       count(category_id) AS categorized_rows,
       (round(10000 * count(category_id) / greatest(count(*), 1)) / 100)::DECIMAL(5, 2) AS match_percent
FROM enriched_events
