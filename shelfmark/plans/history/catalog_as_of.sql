-- The offers and their product data at noon on 15 May 2024.
WITH offers AS (
    SELECT * FROM price_history
    WHERE valid_from <= TIMESTAMP '2024-05-15 12:00:00'
        AND (is_current OR valid_to > TIMESTAMP '2024-05-15 12:00:00')
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, distributor ORDER BY valid_from DESC, price DESC, quantity DESC
    ) = 1
), products AS (
    SELECT * FROM product_history
    WHERE valid_from <= TIMESTAMP '2024-05-15 12:00:00'
        AND (is_current OR valid_to > TIMESTAMP '2024-05-15 12:00:00')
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku
        ORDER BY valid_from DESC, updated_on DESC, details DESC, category DESC, title DESC
    ) = 1
)
SELECT manufacturer, sku, distributor, price, quantity, o.valid_from AS price_since,
    p.valid_from IS NOT NULL AS in_catalog, category, title
FROM offers o LEFT JOIN products p USING (manufacturer, sku)
WHERE manufacturer IS NOT NULL AND sku IS NOT NULL
