-- The keys and version columns of both histories.
SELECT 'price_history' AS history, manufacturer, sku, distributor, valid_from, valid_to, is_current
FROM price_history
UNION ALL
SELECT 'product_history', manufacturer, sku, NULL, valid_from, valid_to, is_current
FROM product_history
