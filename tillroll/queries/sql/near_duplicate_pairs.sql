SELECT event_time, prev_event_time, event_type, product_id, gap / 1e6 AS time_diff_seconds
FROM event_gaps
WHERE gap <= 1000000
