SELECT if(pieces IS NULL, NULL, array_to_string(pieces[1:depth], '.')) AS category_path,
       depth::INTEGER AS depth,
       count(*) AS purchases,
       count(DISTINCT user_id) AS buyers,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT user_id, price, pieces, unnest(coalesce(generate_series(1, len(pieces)), [0])) AS depth
    FROM (SELECT *, string_split(category_code, '.') AS pieces FROM clean_purchases LEFT JOIN unique_items USING (product_id))
)
GROUP BY ALL
