-- Buyable stock by every combination of category, manufacturer and distributor.
-- uses: current_products, priced_offers
SELECT grouping(category, manufacturer, distributor)::INT AS rolled_up,
    category, manufacturer, distributor, count(*) AS offers,
    count(DISTINCT [manufacturer, sku]) AS products,
    sum(quantity)::BIGINT AS units, sum(price * quantity) AS stock_value
FROM priced_offers LEFT JOIN current_products USING (manufacturer, sku)
WHERE quantity > 0
GROUP BY CUBE (category, manufacturer, distributor) HAVING count(*) > 0
