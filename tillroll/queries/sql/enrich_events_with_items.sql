SELECT * FROM enriched_events
