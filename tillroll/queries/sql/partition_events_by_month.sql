SELECT source_table, event_month, count(*) AS row_count, event_month <> source_month AS misfiled
FROM (SELECT *, date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS event_month FROM sourced_events)
GROUP BY ALL
