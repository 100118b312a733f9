-- All rows of the monthly tables, with and without their origin.
sourced_events AS (
    SELECT 'events_2022_oct' AS source_table, DATE '2022-10-01' AS source_month, * FROM events_2022_oct
    UNION ALL SELECT 'events_2022_nov', DATE '2022-11-01', * FROM events_2022_nov
    UNION ALL SELECT 'events_2022_dec', DATE '2022-12-01', * FROM events_2022_dec
    UNION ALL SELECT 'events_2023_jan', DATE '2023-01-01', * FROM events_2023_jan
),
monthly_tables AS (
    SELECT unnest(['events_2022_oct', 'events_2022_nov', 'events_2022_dec', 'events_2023_jan']) AS source_table
),
all_events AS (SELECT * EXCLUDE (source_table, source_month) FROM sourced_events),

-- Each row with the time of the preceding, otherwise equal row, and the gap in microseconds.
event_gaps AS (
    SELECT *,
           lag(event_time) OVER (
               PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time NULLS LAST
           ) AS prev_event_time,
           epoch_us(event_time) - epoch_us(prev_event_time) AS gap
    FROM all_events
),
kept_events AS (
    SELECT * EXCLUDE (prev_event_time, gap) FROM event_gaps WHERE prev_event_time IS NULL OR gap > 1000000
),
clean_events AS (SELECT * FROM kept_events WHERE event_time IS NOT NULL),
clean_purchases AS (SELECT * FROM clean_events WHERE event_type = 'purchase'),
clean_with_arrivals AS (
    SELECT *
    FROM (SELECT * FROM all_events UNION SELECT * EXCLUDE (received_at) FROM event_arrivals)
    WHERE event_time IS NOT NULL
    QUALIFY count(*) OVER (
        PARTITION BY event_type, product_id, price, user_id, user_session
        ORDER BY epoch_us(event_time) RANGE 1000000 PRECEDING
    ) = 1
),
timely_arrivals AS (
    SELECT * EXCLUDE (received_at)
    FROM event_arrivals
    WHERE epoch_us(received_at) - epoch_us(event_time) <= 86400000000
),

-- The catalogue and its edits, each reduced to one row per product.
unique_items AS (
    SELECT DISTINCT ON (product_id) *
    FROM item_catalog
    ORDER BY category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST
),
distinct_edits AS (
    SELECT DISTINCT ON (product_id, updated_at) *
    FROM item_updates
    WHERE product_id IS NOT NULL
    ORDER BY category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST
),
item_states AS (
    SELECT * FROM distinct_edits
    UNION ALL SELECT *, NULL FROM unique_items WHERE product_id IS NOT NULL
),
current_items AS (SELECT DISTINCT ON (product_id) * FROM item_states ORDER BY updated_at DESC NULLS LAST),
enriched_events AS (SELECT * FROM all_events LEFT JOIN unique_items USING (product_id)),

-- The landing files, cut into records, then into cells, which are typed and put together again.
csv_files AS (
    SELECT file_path,
           regexp_extract(file_path, '([^/]*)\.csv$', 1) AS table_name,
           regexp_full_match(file_path, 'customer/[^/]*\.csv') AS holds_events,
           [
               if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS names,
           if(
               file_path LIKE 'customer/%',
               ['event_time', 'event_type', 'product_id', 'price', 'user_id', 'user_session'],
               ['product_id', 'category_id', 'category_code', 'brand', 'description']
           ) AS declared_names
    FROM landing_files
),
csv_records AS (
    SELECT line_id, file_path, line_text FROM landing_lines WHERE file_path <> 'item/item_details.csv'
    UNION ALL
    SELECT min(line_id), file_path, string_agg(line_text, chr(10) ORDER BY line_id)
    FROM (
        SELECT *, count(*) FILTER (quotes_before % 2 = 0) OVER (ORDER BY line_id) AS record_no
        FROM (
            SELECT *,
                   length(line_text) - length(replace(line_text, '"', '')) AS quotes,
                   sum(quotes) OVER (ORDER BY line_id) - quotes AS quotes_before
            FROM landing_lines
            WHERE file_path = 'item/item_details.csv'
        )
    )
    GROUP BY file_path, record_no
),
csv_cells AS (
    SELECT line_id,
           ordinal,
           if(list_position(names, name) = ordinal AND list_contains(declared_names, name), name, NULL) AS declared,
           if(
               written IN (
                   '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
               ),
               NULL,
               written
           ) AS cell
    FROM (
        SELECT line_id, names, declared_names,
               generate_subscripts(names, 1) AS ordinal,
               unnest(names) AS name,
               unnest([if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN fields]) AS written
        FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields FROM csv_records)
        JOIN csv_files USING (file_path)
        WHERE array_to_string(fields, ',') = line_text AND len(fields) = len(names)
    )
),
csv_values AS (
    SELECT *,
           CASE
               WHEN declared = 'event_time' THEN if(
                   regexp_full_match(
                       cell,
                       '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                       || '( UTC|Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))?'
                   ) AND cell NOT LIKE '0000%',
                   epoch_us(try_cast(regexp_replace(cell, '( UTC|Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP))
                   - coalesce(try_cast(regexp_extract(cell, '([+-])\d\d:\d\d$', 1) || '60000000' AS BIGINT)
                       * (try_cast(regexp_extract(cell, '[+-](\d\d):\d\d$', 1) AS INTEGER) * 60
                           + try_cast(cell[-2:] AS INTEGER)), 0),
                   NULL
               )::VARCHAR
               WHEN declared = 'product_id'
                   THEN try_cast(regexp_extract(cell, '^(-?\d+)(\.0+)?$', 1) AS INTEGER)::VARCHAR
               WHEN declared IN ('user_id', 'category_id')
                   THEN try_cast(regexp_extract(cell, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)::VARCHAR
               WHEN declared = 'price'
                   THEN try_cast(regexp_extract(cell, '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2))::VARCHAR
               WHEN declared = 'user_session' THEN if(
                   regexp_full_match(
                       regexp_replace(cell, '^\{(.*)\}$', '\1'),
                       '[[:xdigit:]]{32}|[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'
                   ),
                   regexp_replace(lower(translate(cell, '{}-', '')), '(.{8})(.{4})(.{4})(.{4})', '\1-\2-\3-\4-'),
                   NULL
               )
               ELSE cell
           END AS value
    FROM csv_cells
),
csv_lines AS (
    SELECT line_id, file_path, line_text, table_name, holds_events,
           if(count(ordinal) = 0, 'shape', arg_min(declared, ordinal) FILTER (cell IS NOT NULL AND value IS NULL))
               AS reason,
           CASE WHEN line_text = '' THEN 'blank' WHEN reason IS NULL THEN 'good' ELSE 'bad' END AS status,
           make_timestamp((max(value) FILTER (declared = 'event_time'))::BIGINT) AT TIME ZONE 'UTC' AS event_time,
           max(value) FILTER (declared = 'event_type') AS event_type,
           (max(value) FILTER (declared = 'product_id'))::INTEGER AS product_id,
           (max(value) FILTER (declared = 'price'))::DECIMAL(10, 2) AS price,
           (max(value) FILTER (declared = 'user_id'))::BIGINT AS user_id,
           max(value) FILTER (declared = 'user_session') AS user_session,
           (max(value) FILTER (declared = 'category_id'))::BIGINT AS category_id,
           max(value) FILTER (declared = 'category_code') AS category_code,
           max(value) FILTER (declared = 'brand') AS brand,
           max(value) FILTER (declared = 'description') AS description
    FROM csv_records JOIN csv_files USING (file_path) LEFT JOIN csv_values USING (line_id)
    GROUP BY line_id, file_path, line_text, table_name, holds_events
),
good_lines AS (SELECT * FROM csv_lines WHERE status = 'good'),
refused_files AS (SELECT DISTINCT file_path FROM csv_lines WHERE status = 'bad')
