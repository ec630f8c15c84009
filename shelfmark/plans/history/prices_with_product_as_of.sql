-- The raw prices with the product state known at their time.
SELECT r.*, category, title, p.updated_on AS product_updated_on
FROM raw_prices r
ASOF LEFT JOIN (
    SELECT * FROM raw_products
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, updated_on ORDER BY details DESC, category DESC, title DESC
    ) = 1
) p ON r.manufacturer = p.manufacturer AND r.sku = p.sku AND r.updated_on >= p.updated_on
