-- The staged product rows, with the one that counts for each product marked.
SELECT * EXCLUDE (ingestion_timestamp), row_number() OVER (
    PARTITION BY manufacturer, sku ORDER BY updated_on DESC, details DESC, category DESC, title DESC
) = 1 AS wins
FROM stg_products
