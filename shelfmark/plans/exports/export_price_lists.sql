-- The current offers as they come back from CSV, which has no empty text apart from null.
-- uses: current_offers
SELECT nullif(manufacturer, '') AS manufacturer, nullif(sku, '') AS sku, price, quantity, distributor
FROM current_offers
