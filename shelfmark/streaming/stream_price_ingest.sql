-- The price lines that are accepted.
-- uses: shaped_prices
SELECT line_id, manufacturer, sku, price, quantity, distributor, updated_on
FROM shaped_prices WHERE reason IS NULL
