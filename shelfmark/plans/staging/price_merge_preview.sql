-- Each offer's outcome if the staged prices were merged.
-- uses: staged_price_winners, current_offers
SELECT coalesce(n.manufacturer, o.manufacturer) AS manufacturer, coalesce(n.sku, o.sku) AS sku,
    coalesce(n.distributor, o.distributor) AS distributor,
    CASE
        WHEN o.valid_from IS NULL THEN 'new'
        WHEN n.updated_on IS NULL THEN 'absent'
        WHEN n.price IS DISTINCT FROM o.price OR n.quantity IS DISTINCT FROM o.quantity THEN 'changed'
        ELSE 'unchanged'
    END AS outcome,
    o.price AS old_price, n.price AS new_price, o.quantity AS old_quantity, n.quantity AS new_quantity,
    outcome = 'changed' AND (n.price <> o.price OR n.quantity <> o.quantity) IS NOT TRUE
        AS null_only_change
FROM staged_price_winners n
FULL JOIN current_offers o
    ON [n.manufacturer, n.sku, n.distributor] = [o.manufacturer, o.sku, o.distributor]
