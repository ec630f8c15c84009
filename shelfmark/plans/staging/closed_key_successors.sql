-- The successors that are owed to offers closed at their distributor's last closing time.
-- uses: staged_price_winners
WITH closings AS (
    SELECT distributor, max(valid_to) AS closed_at FROM price_history WHERE NOT is_current GROUP BY 1
)
SELECT w.*, closed_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current,
    closed_at AS ingestion_timestamp
FROM staged_price_winners w JOIN closings USING (distributor)
WHERE (
    SELECT bool_or(h.valid_to = closed_at) AND NOT bool_or(h.is_current) FROM price_history h
    WHERE [w.manufacturer, w.sku, w.distributor] = [h.manufacturer, h.sku, h.distributor]
)
