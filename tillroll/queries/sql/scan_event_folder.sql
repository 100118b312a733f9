SELECT table_name AS source_name, event_time, event_type, product_id, price, user_id, user_session
FROM good_lines
WHERE holds_events
