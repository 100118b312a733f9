SELECT f.table_name,
       if(r.file_path IS NULL, 'loaded', 'refused') AS status,
       count(l.line_id) AS csv_lines,
       if(r.file_path IS NULL, count(*) FILTER (l.status = 'good'), NULL) AS table_rows,
       if(r.file_path IS NULL, sum(l.price), NULL)::DECIMAL(20, 2) AS price_total
FROM csv_files f
LEFT JOIN refused_files r ON r.file_path = f.file_path
LEFT JOIN csv_lines l ON l.file_path = f.file_path
WHERE f.holds_events
GROUP BY f.table_name, r.file_path
