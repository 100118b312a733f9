SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_day,
       event_type,
       count(*) AS row_count,
       count(*) FILTER (gap = 0) AS exact_copies,
       count(*) FILTER (gap BETWEEN 1 AND 1000000) AS near_repeats,
       row_count - exact_copies - near_repeats AS rows_kept,
       (exact_copies + near_repeats) / row_count AS duplicate_share
FROM event_gaps
WHERE event_time IS NOT NULL
GROUP BY event_day, event_type
