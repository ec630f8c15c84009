-- The product history after the staged batch is merged on 2 July 2024.
-- uses: ranked_staged_products
WITH compared AS (
    SELECT *, is_current AND EXISTS (
        FROM ranked_staged_products w
        WHERE wins AND [w.manufacturer, w.sku] = [h.manufacturer, h.sku]
            AND (w.updated_on > h.updated_on
                OR [w.details, w.category, w.title] <> [h.details, h.category, h.title])
    ) AS closes
    FROM product_history h
)
SELECT * EXCLUDE (closes) REPLACE (
    CASE WHEN closes THEN TIMESTAMP '2024-07-02' ELSE valid_to END AS valid_to,
    is_current AND NOT closes AS is_current
)
FROM compared
UNION ALL
SELECT * EXCLUDE (wins), TIMESTAMP '2024-07-02', NULL, wins, TIMESTAMP '2024-07-02'
FROM ranked_staged_products w
WHERE NOT EXISTS (
    FROM compared h
    WHERE is_current AND NOT (wins AND closes) AND [w.manufacturer, w.sku] = [h.manufacturer, h.sku]
)
