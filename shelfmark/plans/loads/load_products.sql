-- The raw products after every valid product file is appended.
-- uses: file_statuses
SELECT * FROM raw_products
UNION ALL
SELECT manufacturer, sku, category, title, details, updated_on
FROM shaped_products JOIN file_statuses USING (file_id)
WHERE feed = 'products' AND status = 'SUCCESS' AND reason IS NULL
