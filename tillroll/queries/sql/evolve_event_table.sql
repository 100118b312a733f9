SELECT table_name AS source_name, event_time, event_type, product_id, price, user_id, user_session,
       coalesce(extra_names, []) AS extra_names,
       coalesce(extra_values, []) AS extra_values
FROM good_lines
LEFT JOIN (
    SELECT line_id,
           list(names[ordinal] ORDER BY names[ordinal]) AS extra_names,
           list(cell ORDER BY names[ordinal]) AS extra_values
    FROM csv_cells JOIN csv_records USING (line_id) JOIN csv_files USING (file_path)
    WHERE declared IS NULL AND cell IS NOT NULL AND list_position(names, names[ordinal]) = ordinal
    GROUP BY line_id
) USING (line_id)
WHERE holds_events
