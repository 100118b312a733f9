SELECT * EXCLUDE (gap),
       gap / 1e6 AS gap_seconds,
       CASE
           WHEN prev_event_time IS NULL OR gap > 1000000 THEN 'new'
           WHEN gap <= 1000000 THEN 'repeat'
           ELSE 'neither'
       END AS verdict
FROM event_gaps
