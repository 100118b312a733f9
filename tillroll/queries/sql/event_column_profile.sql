WITH value_counts AS (
    SELECT source_table, column_name, value, count(*) AS occurrences
    FROM (SELECT COLUMNS(* EXCLUDE (source_month))::VARCHAR FROM sourced_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (event_time, event_type, product_id, price, user_id, user_session))
    GROUP BY ALL
),
all_columns AS (
    SELECT source_table,
           unnest(['event_time', 'event_type', 'product_id', 'price', 'user_id', 'user_session']) AS column_name
    FROM monthly_tables
)
SELECT source_table, column_name,
       coalesce(sum(occurrences), 0)::BIGINT AS row_count,
       coalesce(sum(occurrences) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) AS distinct_values,
       coalesce(max(occurrences) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM all_columns LEFT JOIN value_counts USING (source_table, column_name)
GROUP BY ALL
