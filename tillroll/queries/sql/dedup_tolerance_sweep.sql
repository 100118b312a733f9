SELECT tolerance_seconds,
       (SELECT count(*) FROM event_gaps WHERE prev_event_time IS NULL OR gap > tolerance_seconds * 1000000) AS rows_kept,
       (SELECT count(*) FROM event_gaps WHERE prev_event_time IS NOT NULL AND coalesce(gap, 0) <= tolerance_seconds * 1000000)
           AS rows_removed
FROM (VALUES (0), (1), (2), (5), (10), (60)) tolerances (tolerance_seconds)
