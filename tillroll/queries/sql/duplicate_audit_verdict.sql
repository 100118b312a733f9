WITH compared AS (
    SELECT stage,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER (
               PARTITION BY stage, event_type, product_id, price, user_id, user_session ORDER BY event_time
           )) AS gap,
           row_number() OVER (
               PARTITION BY stage, event_type, product_id, price, user_id, user_session, event_time
           ) AS copy_no
    FROM (SELECT 'before' AS stage, * FROM all_events UNION ALL SELECT 'after', * FROM kept_events)
)
SELECT stage,
       count(copy_no) AS row_count,
       count(*) FILTER (copy_no = 2) AS exact_groups,
       count(*) FILTER (gap <= 1000000) AS near_pairs,
       exact_groups + near_pairs = 0 AS passed
FROM (VALUES ('before'), ('after')) stages (stage) LEFT JOIN compared USING (stage)
GROUP BY stage
