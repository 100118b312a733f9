SELECT * EXCLUDE (event_time), event_time, count(*) AS count
FROM all_events
GROUP BY ALL
HAVING count(*) > 1
