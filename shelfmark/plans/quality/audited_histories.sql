-- The keys and validity of both histories, under their names in the audit log.
SELECT 'prices' AS table_name, [manufacturer, sku, distributor] AS business_key, valid_from, valid_to
FROM price_history
UNION ALL
SELECT 'products_v2', [manufacturer, sku], valid_from, valid_to FROM product_history
