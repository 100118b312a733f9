SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS event_rows,
       count(category_id) AS categorized_rows,
       (round(10000 * categorized_rows / event_rows) / 100)::DECIMAL(5, 2) AS match_percent
FROM timely_arrivals LEFT JOIN unique_items USING (product_id)
GROUP BY hour_start
