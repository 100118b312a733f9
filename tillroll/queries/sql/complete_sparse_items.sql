SELECT product_id,
       coalesce(item.category_id, agreed.category_id) AS category_id,
       coalesce(item.category_code, agreed.category_code) AS category_code,
       coalesce(item.brand, agreed.brand) AS brand,
       (item.category_id IS NULL AND agreed.category_id IS NOT NULL)::INTEGER
       + (item.category_code IS NULL AND agreed.category_code IS NOT NULL)::INTEGER
       + (item.brand IS NULL AND agreed.brand IS NOT NULL)::INTEGER AS filled_values
FROM unique_items AS item
JOIN (
    SELECT product_id,
           if(count(DISTINCT other.category_id) = 1, any_value(other.category_id), NULL) AS category_id,
           if(count(DISTINCT other.category_code) = 1, any_value(other.category_code), NULL) AS category_code,
           if(count(DISTINCT other.brand) = 1, any_value(other.brand), NULL) AS brand
    FROM item_catalog AS other JOIN unique_items AS chosen USING (product_id)
    WHERE (other.category_id = chosen.category_id) IS NOT FALSE
      AND (other.category_code = chosen.category_code) IS NOT FALSE
      AND (other.brand = chosen.brand) IS NOT FALSE
    GROUP BY product_id
) AS agreed USING (product_id)
