SELECT source_table AS source_name, count(source_month) AS row_count, NULL::BOOLEAN AS matches_total
FROM monthly_tables LEFT JOIN sourced_events USING (source_table)
GROUP BY source_table
UNION ALL SELECT 'total', count(*), NULL FROM all_events
UNION ALL SELECT 'customers', count(*), true FROM all_events
