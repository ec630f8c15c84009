-- Each current product with its cheapest buyable offer.
-- uses: current_products, current_offers
SELECT manufacturer, sku, category, title, count(o.valid_from) AS offers,
    count(*) FILTER (buyable) AS buyable_offers,
    coalesce(sum(quantity) FILTER (buyable), 0)::BIGINT AS units,
    min(price) FILTER (buyable) AS best_price,
    first(distributor ORDER BY price, quantity DESC, distributor) FILTER (buyable) AS best_distributor
FROM current_products
LEFT JOIN (
    SELECT *, isfinite(price) AND price > 0 AND quantity > 0 AS buyable FROM current_offers
) o USING (manufacturer, sku)
WHERE manufacturer IS NOT NULL AND sku IS NOT NULL
GROUP BY ALL
