SELECT catalog_form, event_rows, joined_rows, joined_rows - event_rows AS extra_rows, extra_rows = 0 AS passed
FROM (
    SELECT *, (SELECT count(*) FROM all_events) AS event_rows
    FROM (
        VALUES ('raw', (SELECT count(*) FROM all_events LEFT JOIN item_catalog USING (product_id))),
               ('unique', (SELECT count(*) FROM enriched_events))
    ) joins (catalog_form, joined_rows)
)
