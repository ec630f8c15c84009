-- One row per version of an offer, with the version of its product that had last begun by then.
SELECT f.manufacturer, f.sku, distributor, f.valid_from, price, quantity,
    category, title, p.valid_from AS product_valid_from
FROM (
    SELECT * FROM price_history
    WHERE manufacturer IS NOT NULL AND sku IS NOT NULL AND (is_current OR valid_to IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, distributor, valid_from ORDER BY price DESC, quantity DESC
    ) = 1
) f
ASOF LEFT JOIN (
    SELECT * FROM product_history
    WHERE is_current OR valid_to IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, valid_from
        ORDER BY updated_on DESC, details DESC, category DESC, title DESC
    ) = 1
) p ON f.manufacturer = p.manufacturer AND f.sku = p.sku AND f.valid_from >= p.valid_from
