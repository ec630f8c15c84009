-- The products that get an estimated price, with their market price.
-- uses: dated_products, priced_offers
SELECT manufacturer, sku, median(price) AS market_price
FROM dated_products LEFT JOIN priced_offers USING (manufacturer, sku)
GROUP BY manufacturer, sku, is_new HAVING is_new OR market_price IS NULL
