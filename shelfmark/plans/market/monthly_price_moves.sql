-- Each categorised offer's usable prices at the start and end of the months February to June 2024.
-- uses: current_products
WITH month_ends AS (
    SELECT manufacturer, sku, distributor, opening, price
    FROM price_history,
        generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) m(opening)
    WHERE valid_from < opening + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, distributor, opening ORDER BY valid_from DESC, price DESC
    ) = 1 AND isfinite(price) AND price > 0
)
SELECT category, n.opening::DATE AS month_start, manufacturer, sku, distributor,
    o.price AS old_price, n.price AS new_price, n.price / o.price AS price_ratio
FROM month_ends n
JOIN month_ends o USING (manufacturer, sku, distributor)
JOIN current_products USING (manufacturer, sku)
WHERE n.opening = o.opening + INTERVAL 1 MONTH
