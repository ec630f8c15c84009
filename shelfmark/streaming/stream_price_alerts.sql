-- The alerts that the staged prices raise against the current offers.
-- uses: current_offers
SELECT DISTINCT n.manufacturer, n.sku, n.distributor, n.updated_on, alert,
    o.price AS old_price, n.price AS new_price, o.quantity AS old_quantity, n.quantity AS new_quantity
FROM stg_prices n
JOIN current_offers o
    ON [n.manufacturer, n.sku, n.distributor] = [o.manufacturer, o.sku, o.distributor],
    unnest(['price_jump', 'price_drop', 'sold_out']) kinds(alert)
WHERE CASE
    WHEN alert = 'sold_out' THEN o.quantity > 0 AND n.quantity <= 0
    WHEN NOT (isfinite(o.price) AND o.price > 0 AND isfinite(n.price) AND n.price > 0) THEN false
    WHEN alert = 'price_jump' THEN n.price >= 2 * o.price
    ELSE n.price <= o.price / 2
END
