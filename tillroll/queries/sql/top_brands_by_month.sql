SELECT event_month,
       row_number() OVER (PARTITION BY event_month ORDER BY revenue DESC, brand)::INTEGER AS brand_rank,
       brand, purchases, revenue
FROM (
    SELECT date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS event_month,
           brand,
           count(*) AS purchases,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM clean_purchases JOIN unique_items USING (product_id)
    WHERE brand IS NOT NULL
    GROUP BY ALL
)
QUALIFY brand_rank <= 10
