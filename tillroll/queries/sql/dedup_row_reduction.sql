SELECT *, rows_before - rows_after AS rows_removed
FROM (
    VALUES ('events', (SELECT count(*) FROM all_events), (SELECT count(*) FROM kept_events)),
           ('items', (SELECT count(*) FROM item_catalog), (SELECT count(*) FROM unique_items))
) counts (dataset, rows_before, rows_after)
