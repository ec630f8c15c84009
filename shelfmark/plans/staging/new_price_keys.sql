-- The staged price rows whose offer has no current version.
SELECT s.* EXCLUDE (ingestion_timestamp), versions > 0 AS seen_before, last_closed_at
FROM stg_prices s, LATERAL (
    SELECT count(*) AS versions, bool_or(is_current) AS has_current, max(valid_to) AS last_closed_at
    FROM price_history h
    WHERE [s.manufacturer, s.sku, s.distributor] = [h.manufacturer, h.sku, h.distributor]
)
WHERE has_current IS NOT TRUE
