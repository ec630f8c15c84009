-- The offers in stock on 1 June 2024, and whether they ran out within four weeks.
-- uses: offer_versions
SELECT manufacturer, sku, distributor, quantity, EXISTS (
    FROM offer_versions later
    WHERE [later.manufacturer, later.sku, later.distributor] = [v.manufacturer, v.sku, v.distributor]
        AND later.quantity <= 0
        AND later.valid_from >= TIMESTAMP '2024-06-01' AND later.valid_from < TIMESTAMP '2024-06-29'
) AS ran_out
FROM offer_versions v
WHERE quantity > 0 AND valid_from < TIMESTAMP '2024-06-01'
    AND (next_from IS NULL OR next_from >= TIMESTAMP '2024-06-01')
