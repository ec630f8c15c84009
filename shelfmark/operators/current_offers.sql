-- One current row per offer.
SELECT * FROM price_history
WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY manufacturer, sku, distributor ORDER BY valid_from DESC, price DESC, quantity DESC
) = 1
