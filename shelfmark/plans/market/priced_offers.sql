-- The current offers that have a product key and a finite positive price.
-- uses: current_offers
SELECT manufacturer, sku, distributor, price, quantity FROM current_offers
WHERE manufacturer IS NOT NULL AND sku IS NOT NULL AND isfinite(price) AND price > 0
