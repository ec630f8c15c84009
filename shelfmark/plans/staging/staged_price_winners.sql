-- The staged row that counts for each offer.
SELECT * EXCLUDE (ingestion_timestamp) FROM stg_prices
QUALIFY row_number() OVER (
    PARTITION BY manufacturer, sku, distributor ORDER BY updated_on DESC, price DESC, quantity DESC
) = 1
