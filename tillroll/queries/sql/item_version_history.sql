WITH changes AS (
    SELECT *
    FROM item_states
    QUALIFY (category_id, category_code, brand) IS DISTINCT FROM
        lag((category_id, category_code, brand)) OVER (PARTITION BY product_id ORDER BY updated_at NULLS FIRST)
)
SELECT product_id, row_number() OVER history::INTEGER AS version_no, category_id, category_code, brand,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY updated_at NULLS FIRST)
