-- The summary report after each run has loaded the files before its first failure.
-- uses: batch_load_restart
WITH loaded AS (
    SELECT file_id, feed FROM batch_load_restart JOIN feed_files USING (file_id)
    WHERE outcome = 'loaded' AND attempt = 1
), products AS (
    SELECT manufacturer, sku, category FROM raw_products
    UNION ALL
    SELECT manufacturer, sku, category FROM shaped_products JOIN loaded USING (file_id)
    WHERE feed = 'products' AND reason IS NULL
), prices AS (
    SELECT sku, distributor FROM raw_prices
    UNION
    SELECT sku, distributor FROM shaped_prices JOIN loaded USING (file_id) WHERE feed = 'prices'
)
SELECT 'unique_product_records' AS metric, NULL::VARCHAR AS group_key, count(DISTINCT sku) AS value
FROM products
UNION ALL SELECT 'unique_manufacturers', NULL, count(DISTINCT manufacturer) FROM products
UNION ALL SELECT 'unique_categories', NULL, count(DISTINCT category) FROM products
UNION ALL SELECT 'unique_price_records', NULL, count(sku || distributor) FROM prices
UNION ALL SELECT 'unique_distributors', NULL, count(DISTINCT distributor) FROM prices
UNION ALL SELECT 'product_records_per_category', category, count(sku) FROM products GROUP BY 2
UNION ALL SELECT 'price_records_per_distributor', distributor, count(sku) FROM prices GROUP BY 2
UNION ALL SELECT 'product_records_per_manufacturer', manufacturer, count(sku) FROM products GROUP BY 2
