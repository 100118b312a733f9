SELECT * FROM kept_events
