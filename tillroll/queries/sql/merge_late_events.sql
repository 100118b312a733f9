SELECT 'insert' AS change_type, * FROM (SELECT * FROM clean_with_arrivals EXCEPT SELECT * FROM clean_events)
UNION ALL
SELECT 'delete', * FROM (SELECT * FROM clean_events EXCEPT SELECT * FROM clean_with_arrivals)
