-- What loading each expected file by itself comes to.
-- uses: shaped_products, shaped_prices
SELECT f.*, coalesce(good, 0) AS records,
    CASE
        WHEN NOT delivered OR bad > 0 THEN 'ERROR'
        WHEN feed = 'prices' AND list_has_all(
            string_split(lower(replace(header, '"', '')), ','),
            ['manufacturer', 'sku', 'price', 'quantity']
        ) IS NOT TRUE THEN 'ERROR'
        WHEN good > 0 THEN 'SUCCESS'
        ELSE 'EMPTY'
    END AS status
FROM feed_files f
LEFT JOIN (
    SELECT 'products' AS feed, file_id, count(*) FILTER (reason IS NULL) AS good,
        count(*) FILTER (reason IN ('invalid_json', 'bad_time')) AS bad
    FROM shaped_products GROUP BY ALL
    UNION ALL
    SELECT 'prices', file_id, count(*) FILTER (reason IS NULL), count(reason)
    FROM shaped_prices GROUP BY ALL
) USING (feed, file_id)
WHERE feed IN ('products', 'prices')
