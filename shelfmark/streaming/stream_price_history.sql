-- The backfilled history, with the last load that confirmed each version.
-- uses: price_history_backfill
SELECT * EXCLUDE (is_current), (
    SELECT max(updated_on) FROM raw_prices r
    WHERE [r.manufacturer, r.sku, r.distributor] = [h.manufacturer, h.sku, h.distributor]
        AND (h.valid_to IS NULL OR updated_on < h.valid_to)
) AS last_confirmed, is_current
FROM price_history_backfill h
