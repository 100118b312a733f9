WITH violations AS (
    SELECT 'exact' AS kind, * FROM all_events GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'near', * EXCLUDE (prev_event_time, gap) FROM event_gaps WHERE gap <= 1000000
)
SELECT kind,
       row_number() OVER (
           PARTITION BY kind ORDER BY event_time, event_type, product_id, price, user_id, user_session
       )::INTEGER AS ordinal,
       * EXCLUDE (kind),
       count(*) OVER (PARTITION BY kind) AS total_violations,
       greatest(total_violations - 5, 0) AS more_violations
FROM violations
QUALIFY ordinal <= 5
