-- One unbroken chain of differing versions per offer.
WITH versions AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, distributor, valid_from
        ORDER BY updated_on DESC, price DESC, quantity DESC, ingestion_timestamp DESC
    ) = 1
), changes AS (
    SELECT * FROM versions
    WINDOW offer AS (PARTITION BY manufacturer, sku, distributor ORDER BY valid_from)
    QUALIFY row_number() OVER offer = 1
        OR price IS DISTINCT FROM lag(price) OVER offer
        OR quantity IS DISTINCT FROM lag(quantity) OVER offer
)
SELECT * REPLACE (
    lead(valid_from) OVER chain AS valid_to, lead(valid_from) OVER chain IS NULL AS is_current
)
FROM changes
WINDOW chain AS (PARTITION BY manufacturer, sku, distributor ORDER BY valid_from)
