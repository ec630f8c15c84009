-- The successors that are owed to products closed at the last closing time.
-- uses: ranked_staged_products
WITH closing AS (SELECT max(valid_to) AS closed_at FROM product_history WHERE NOT is_current)
SELECT w.* EXCLUDE (wins), closed_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current,
    closed_at AS ingestion_timestamp
FROM ranked_staged_products w, closing
WHERE wins AND (
    SELECT bool_or(h.valid_to = closed_at) AND NOT bool_or(h.is_current) FROM product_history h
    WHERE [w.manufacturer, w.sku] = [h.manufacturer, h.sku]
)
