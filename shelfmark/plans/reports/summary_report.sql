-- The eight statistics of the raw tables.
SELECT 'unique_product_records' AS metric, NULL::VARCHAR AS group_key, count(DISTINCT sku) AS value
FROM raw_products
UNION ALL
SELECT 'unique_manufacturers', NULL, count(DISTINCT manufacturer) FROM raw_products
UNION ALL
SELECT 'unique_categories', NULL, count(DISTINCT category) FROM raw_products
UNION ALL
SELECT 'unique_price_records', NULL, count(DISTINCT [sku, distributor]) FROM raw_prices
WHERE sku IS NOT NULL AND distributor IS NOT NULL
UNION ALL
SELECT 'unique_distributors', NULL, count(DISTINCT distributor) FROM raw_prices
UNION ALL
SELECT 'product_records_per_category', category, count(sku) FROM raw_products GROUP BY 2
UNION ALL
SELECT 'price_records_per_distributor', distributor, count(DISTINCT sku) FROM raw_prices GROUP BY 2
UNION ALL
SELECT 'product_records_per_manufacturer', manufacturer, count(sku) FROM raw_products GROUP BY 2
