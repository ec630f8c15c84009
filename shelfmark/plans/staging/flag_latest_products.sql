-- The staged product rows with their key's latest source time.
SELECT * EXCLUDE (ingestion_timestamp),
    max(updated_on) OVER (PARTITION BY manufacturer, sku) AS latest_updated_on,
    updated_on = latest_updated_on AS is_latest
FROM stg_products
