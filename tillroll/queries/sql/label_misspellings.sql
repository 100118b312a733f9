SELECT column_name,
       spelling,
       count(*) AS row_count,
       first_value(spelling) OVER (
           PARTITION BY column_name, lower(regexp_replace(spelling, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g'))
           ORDER BY count(*) DESC, spelling
       ) AS usual_spelling
FROM (
    SELECT 'event_type' AS column_name, event_type AS spelling FROM all_events
    UNION ALL SELECT 'brand', brand FROM item_catalog
)
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
