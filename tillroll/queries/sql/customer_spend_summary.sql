SELECT user_id,
       ((SELECT max(event_time AT TIME ZONE 'UTC')::DATE FROM clean_events) - last_day)::INTEGER AS recency_days,
       purchase_days,
       spend,
       rank() OVER (ORDER BY spend DESC) AS spend_rank
FROM (
    SELECT user_id,
           max(event_time AT TIME ZONE 'UTC')::DATE AS last_day,
           count(DISTINCT (event_time AT TIME ZONE 'UTC')::DATE) AS purchase_days,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS spend
    FROM clean_purchases
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
