-- How often each offer's price and quantity changed, and how often it had no stock.
-- uses: offer_versions
SELECT manufacturer, sku, distributor,
    count(*) FILTER (NOT is_first AND price IS DISTINCT FROM old_price) AS price_changes,
    count(*) FILTER (NOT is_first AND quantity IS DISTINCT FROM old_quantity) AS quantity_changes,
    count(*) FILTER (quantity <= 0) AS stockout_versions
FROM offer_versions GROUP BY ALL
