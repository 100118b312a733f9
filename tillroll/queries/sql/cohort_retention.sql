WITH activity AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week
    FROM clean_events
    WHERE user_id IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM activity
    GROUP BY user_id
)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(*) AS active_users,
       cohort_users,
       active_users / cohort_users AS retention
FROM activity JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_users
