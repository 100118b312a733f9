SELECT file_path,
       count(line_id) AS csv_lines,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'bad') AS bad_lines,
       count(*) FILTER (status = 'good') AS good_lines,
       count(*) FILTER (status <> 'good') = 0 AS counts_match
FROM csv_files f LEFT JOIN csv_lines USING (file_path)
WHERE f.holds_events OR file_path = 'item/item.csv'
GROUP BY file_path
