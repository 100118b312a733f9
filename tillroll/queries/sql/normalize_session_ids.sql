SELECT user_session, count(*) AS line_count, count(DISTINCT cell) AS spellings
FROM good_lines JOIN csv_cells USING (line_id)
WHERE holds_events AND declared = 'user_session' AND cell IS NOT NULL
GROUP BY user_session
