WITH dated AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, * FROM all_events WHERE event_time IS NOT NULL),
days AS (
    SELECT day, sum(copies)::BIGINT AS day_rows, avg((copies > 1)::INTEGER) AS copied
    FROM (SELECT *, count(*) AS copies FROM dated GROUP BY ALL)
    GROUP BY day
),
busy_days AS (FROM days WHERE day_rows >= 0.1::DOUBLE * (SELECT median(day_rows) FROM dated JOIN days USING (day))),
gaps AS (SELECT day + 1 AS since, lead(day) OVER (ORDER BY day) - 1 AS until FROM busy_days),
calendar AS (
    SELECT day AS event_day FROM days
    UNION SELECT unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE FROM gaps WHERE until - since < 366
    UNION SELECT unnest([since, until]) FROM gaps WHERE until - since >= 366
),
usual AS (
    SELECT event_day, median(day_rows) AS usual_rows
    FROM (
        FROM calendar JOIN days ON day <> event_day
        QUALIFY row_number() OVER (PARTITION BY event_day, day < event_day ORDER BY abs(day - event_day)) <= 3
    )
    GROUP BY event_day
)
SELECT event_day,
       coalesce(day_rows, 0) AS event_rows,
       usual_rows,
       coalesce(copied, 0) AS copied_share,
       CASE
           WHEN event_rows = 0 THEN 'missing'
           WHEN copied_share > 0.5 THEN 'doubled'
           WHEN event_rows * 2 <= usual_rows THEN 'low'
           WHEN event_rows >= usual_rows * 2 THEN 'high'
           ELSE 'normal'
       END AS verdict
FROM calendar LEFT JOIN usual USING (event_day) LEFT JOIN days ON day = event_day
