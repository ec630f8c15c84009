-- The price history of the raw loads.
WITH winners AS (
    SELECT * FROM raw_prices
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, distributor, updated_on ORDER BY price DESC, quantity DESC
    ) = 1
), changes AS (
    SELECT * FROM winners
    WINDOW offer AS (PARTITION BY manufacturer, sku, distributor ORDER BY updated_on)
    QUALIFY row_number() OVER offer = 1
        OR price IS DISTINCT FROM lag(price) OVER offer
        OR quantity IS DISTINCT FROM lag(quantity) OVER offer
)
SELECT manufacturer, sku, distributor, price, quantity, updated_on AS valid_from,
    lead(updated_on) OVER (PARTITION BY manufacturer, sku, distributor ORDER BY updated_on) AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
