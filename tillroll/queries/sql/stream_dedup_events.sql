SELECT *
FROM (SELECT DISTINCT * FROM timely_arrivals)
QUALIFY count(*) OVER (
    PARTITION BY event_type, product_id, price, user_id, user_session
    ORDER BY epoch_us(event_time) RANGE 1000000 PRECEDING
) = 1
