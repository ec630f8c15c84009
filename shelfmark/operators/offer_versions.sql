-- One row per offer and valid_from, with the values before it and the start of the next.
SELECT *,
    row_number() OVER offer = 1 AS is_first,
    lag(price) OVER offer AS old_price,
    lag(quantity) OVER offer AS old_quantity,
    lead(valid_from) OVER offer AS next_from
FROM (
    SELECT manufacturer, sku, distributor, valid_from, price, quantity FROM price_history
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, distributor, valid_from ORDER BY price DESC, quantity DESC
    ) = 1
)
WINDOW offer AS (PARTITION BY manufacturer, sku, distributor ORDER BY valid_from)
