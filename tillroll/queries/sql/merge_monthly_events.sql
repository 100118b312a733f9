SELECT * FROM all_events
