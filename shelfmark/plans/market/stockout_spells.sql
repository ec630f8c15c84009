-- The runs of versions without stock. Those of one run have the same count of stocked versions.
-- uses: offer_versions
WITH known AS (
    SELECT manufacturer, sku, distributor, valid_from, quantity,
        count(*) FILTER (quantity > 0) OVER offer AS stocked_versions,
        lag(quantity) OVER offer AS before, lead(valid_from) OVER offer AS next_start,
        lead(quantity) OVER offer AS next_quantity
    FROM offer_versions WHERE quantity IS NOT NULL
    WINDOW offer AS (PARTITION BY manufacturer, sku, distributor ORDER BY valid_from)
)
SELECT manufacturer, sku, distributor, min(valid_from) AS started_at,
    last(next_start ORDER BY valid_from) AS ended_at,
    first(before ORDER BY valid_from) AS quantity_before,
    last(next_quantity ORDER BY valid_from) AS restock_quantity
FROM known WHERE quantity <= 0 GROUP BY manufacturer, sku, distributor, stocked_versions
