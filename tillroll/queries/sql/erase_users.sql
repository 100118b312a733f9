WITH stored AS (
    SELECT source_table AS table_name, user_id, price, NULL AS category_id FROM sourced_events
    UNION ALL SELECT 'customers_old', user_id, price, NULL FROM clean_events
    UNION ALL SELECT 'customers', user_id, price, category_id FROM clean_events LEFT JOIN unique_items USING (product_id)
),
judged AS (SELECT *, (user_id IN (SELECT user_id FROM event_arrivals)) IS TRUE AS erased FROM stored)
SELECT table_name,
       count(erased) AS rows_before,
       count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (NOT erased) AS rows_after,
       count(DISTINCT user_id) FILTER (erased) AS users_erased,
       (sum(price) FILTER (NOT erased))::DECIMAL(20, 2) AS price_total,
       count(category_id) FILTER (NOT erased) AS categorized_rows
FROM (SELECT source_table AS table_name FROM monthly_tables UNION ALL SELECT unnest(['customers', 'customers_old']))
LEFT JOIN judged USING (table_name)
GROUP BY table_name
