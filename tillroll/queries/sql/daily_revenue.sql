WITH raw AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_day, sum(price) AS total
    FROM all_events
    WHERE event_type = 'purchase' AND event_time IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT event_day,
           count(event_time) AS purchases,
           count(DISTINCT user_id) AS buyers,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
           coalesce(total, 0)::DECIMAL(20, 2) AS raw_revenue
    FROM raw LEFT JOIN clean_purchases ON (event_time AT TIME ZONE 'UTC')::DATE = event_day
    GROUP BY event_day, total
)
SELECT *, sum(revenue) OVER (ORDER BY event_day)::DECIMAL(20, 2) AS running_revenue FROM days
