-- The raw prices after every valid price file is appended.
-- uses: file_statuses
SELECT * FROM raw_prices
UNION ALL
SELECT manufacturer, sku, price, quantity, f.distributor, updated_on
FROM shaped_prices JOIN file_statuses f USING (file_id)
WHERE feed = 'prices' AND status = 'SUCCESS'
