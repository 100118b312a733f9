WITH header_columns AS (
    SELECT *, generate_subscripts(names, 1)::INTEGER AS ordinal, unnest(names) AS column_name
    FROM csv_files
    WHERE holds_events
),
contents AS (
    SELECT file_path, ordinal,
           count(*) AS filled_rows,
           CASE
               WHEN bool_and(regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
               WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
               WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
           END AS inferred_type
    FROM csv_cells JOIN good_lines USING (line_id)
    WHERE cell IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, ordinal, column_name,
       list_contains(declared_names, column_name) AND list_position(names, column_name) = ordinal AS declared,
       if(
           declared,
           ['timestamp', 'string', 'int', 'decimal(10,2)', 'bigint', 'string'][list_position(declared_names, column_name)],
           coalesce(inferred_type, 'string')
       ) AS data_type,
       coalesce(filled_rows, 0) AS filled_rows
FROM header_columns LEFT JOIN contents USING (file_path, ordinal)
