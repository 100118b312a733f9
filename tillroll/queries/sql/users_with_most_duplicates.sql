SELECT row_number() OVER (ORDER BY rows_removed DESC, user_id)::INTEGER AS user_rank, *
FROM (
    SELECT user_id,
           count(*) AS row_count,
           count(*) FILTER (gap IS NULL OR gap > 1000000) AS rows_kept,
           row_count - rows_kept AS rows_removed
    FROM event_gaps
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
    GROUP BY user_id
)
WHERE rows_removed > 0
QUALIFY user_rank <= 100
