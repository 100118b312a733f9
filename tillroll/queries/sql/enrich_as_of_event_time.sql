WITH last_edits AS (
    SELECT product_id, event_time, max(updated_at) AS updated_at
    FROM all_events JOIN distinct_edits USING (product_id)
    WHERE updated_at <= event_time
    GROUP BY ALL
)
SELECT e.* REPLACE (
    if(updated_at IS NULL, e.category_id, u.category_id) AS category_id,
    if(updated_at IS NULL, e.category_code, u.category_code) AS category_code,
    if(updated_at IS NULL, e.brand, u.brand) AS brand
)
FROM enriched_events e
LEFT JOIN last_edits USING (product_id, event_time)
LEFT JOIN distinct_edits u USING (product_id, updated_at)
