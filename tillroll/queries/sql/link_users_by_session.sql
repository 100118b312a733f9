WITH RECURSIVE visits AS (SELECT DISTINCT user_id, user_session FROM all_events WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other_id FROM visits a JOIN visits b USING (user_session)),
reached (user_id, from_id) AS (
    SELECT DISTINCT user_id, user_id FROM visits WHERE user_id NOT IN (SELECT user_id FROM links WHERE other_id < user_id)
    UNION
    SELECT other_id, from_id FROM reached JOIN links USING (user_id) WHERE from_id < other_id
)
SELECT user_id, min(from_id) AS group_id, count(*) OVER (PARTITION BY min(from_id)) AS group_size
FROM reached
GROUP BY user_id
