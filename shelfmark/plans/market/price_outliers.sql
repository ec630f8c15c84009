-- The offers at twice or half their product's median price, or beyond.
-- uses: priced_offers
SELECT manufacturer, sku, distributor, price, median(price) OVER product AS median_price,
    count(*) OVER product AS offers,
    CASE WHEN price >= 2 * median_price THEN 'high' WHEN price <= median_price / 2 THEN 'low' END
        AS direction
FROM priced_offers
WINDOW product AS (PARTITION BY manufacturer, sku)
QUALIFY offers >= 3 AND direction IS NOT NULL
