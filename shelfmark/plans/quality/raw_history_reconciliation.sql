-- Each load's rows by what the history valid at their time says.
SELECT distributor, updated_on, count(*) FILTER (agrees) AS matched_rows,
    count(*) FILTER (NOT agrees) AS differing_rows, count(*) FILTER (agrees IS NULL) AS missing_rows
FROM (
    SELECT distributor, updated_on, (
        SELECT bool_or(h.price IS NOT DISTINCT FROM r.price AND h.quantity IS NOT DISTINCT FROM r.quantity)
        FROM price_history h
        WHERE [r.manufacturer, r.sku, r.distributor] = [h.manufacturer, h.sku, h.distributor]
            AND valid_from <= r.updated_on AND (is_current OR valid_to > r.updated_on)
    ) AS agrees
    FROM raw_prices r
)
GROUP BY ALL
