SELECT * EXCLUDE (source_month)
FROM (SELECT DISTINCT * FROM sourced_events WHERE event_time IS NOT NULL)
WINDOW own_forerunners AS (
    PARTITION BY source_table, event_type, product_id, price, user_id, user_session
    ORDER BY epoch_us(event_time) RANGE BETWEEN 1000000 PRECEDING AND 1 PRECEDING
), all_forerunners AS (
    PARTITION BY event_type, product_id, price, user_id, user_session
    ORDER BY epoch_us(event_time) RANGE BETWEEN 1000000 PRECEDING AND 1 PRECEDING
), copies AS (
    PARTITION BY event_time, event_type, product_id, price, user_id, user_session
)
QUALIFY count(*) OVER own_forerunners = 0
    AND (count(*) OVER all_forerunners > 0 OR min(source_month) OVER copies < source_month)
