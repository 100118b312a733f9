SELECT line_id, file_path, line_text, reason
FROM csv_lines
WHERE status = 'bad' AND (holds_events OR file_path = 'item/item.csv')
