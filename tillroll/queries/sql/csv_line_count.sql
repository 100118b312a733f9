SELECT file_path, count(line_id) AS csv_lines
FROM landing_files LEFT JOIN landing_lines USING (file_path)
GROUP BY file_path
