WITH kept AS (
    SELECT line_id,
           product_id IN (
               SELECT product_id FROM good_lines WHERE file_path = 'item/item.csv' AND category_id IS NOT NULL
           ) IS TRUE AS categorized
    FROM good_lines
    WHERE holds_events
    WINDOW same_event AS (
        PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time NULLS LAST, line_id
    )
    QUALIFY lag(event_time) OVER same_event IS NULL
        OR epoch_us(event_time) - epoch_us(lag(event_time) OVER same_event) > 1000000
)
SELECT file_path,
       count(line_id) AS csv_lines,
       count(*) FILTER (status <> 'good') AS unloaded_lines,
       count(*) FILTER (status = 'good' AND categorized IS NULL) AS removed_rows,
       count(categorized) AS kept_rows,
       count(*) FILTER (categorized) AS categorized_rows
FROM csv_files f LEFT JOIN csv_lines USING (file_path) LEFT JOIN kept USING (line_id)
WHERE f.holds_events
GROUP BY file_path
