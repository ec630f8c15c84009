-- The price history after the staged batch is merged on 2 July 2024.
-- uses: staged_price_winners
WITH compared AS (
    SELECT *, is_current AND EXISTS (
        FROM staged_price_winners w
        WHERE [w.manufacturer, w.sku, w.distributor] = [h.manufacturer, h.sku, h.distributor]
            AND (w.price IS DISTINCT FROM h.price OR w.quantity IS DISTINCT FROM h.quantity)
    ) AS closes
    FROM price_history h
), stored AS (
    SELECT * EXCLUDE (closes) REPLACE (
        CASE WHEN closes THEN TIMESTAMP '2024-07-02' ELSE valid_to END AS valid_to,
        is_current AND NOT closes AS is_current
    )
    FROM compared
)
SELECT * FROM stored
UNION ALL
SELECT *, TIMESTAMP '2024-07-02', NULL, true, TIMESTAMP '2024-07-02' FROM staged_price_winners w
WHERE NOT EXISTS (
    FROM stored h
    WHERE is_current
        AND [w.manufacturer, w.sku, w.distributor] = [h.manufacturer, h.sku, h.distributor]
)
