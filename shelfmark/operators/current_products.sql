-- One current row per product.
SELECT * FROM product_history
WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY manufacturer, sku
    ORDER BY valid_from DESC, updated_on DESC, details DESC, category DESC, title DESC
) = 1
