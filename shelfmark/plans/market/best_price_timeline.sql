-- The periods of each product's lowest buyable price.
-- uses: offer_versions
WITH moments AS (
    SELECT *, (
        SELECT min(price) FROM offer_versions v
        WHERE v.manufacturer = m.manufacturer AND v.sku = m.sku
            AND v.valid_from <= m.valid_from AND (next_from IS NULL OR next_from > m.valid_from)
            AND isfinite(price) AND price > 0 AND quantity > 0
    ) AS best_price
    FROM (SELECT DISTINCT manufacturer, sku, valid_from FROM offer_versions) m
), changes AS (
    SELECT * FROM moments
    QUALIFY best_price IS DISTINCT FROM
        lag(best_price) OVER (PARTITION BY manufacturer, sku ORDER BY valid_from)
)
SELECT manufacturer, sku, valid_from,
    lead(valid_from) OVER (PARTITION BY manufacturer, sku ORDER BY valid_from) AS valid_to, best_price
FROM changes QUALIFY best_price IS NOT NULL
