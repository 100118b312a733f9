SELECT *, event_count / sum(event_count) OVER (PARTITION BY event_month) AS share
FROM (
    SELECT date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS event_month, event_type, count(*) AS event_count
    FROM clean_events
    GROUP BY ALL
)
