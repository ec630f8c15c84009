-- The current offers that two or more later lists of their distributor left out.
-- uses: current_offers
WITH offers AS (
    SELECT manufacturer, sku, distributor, valid_from AS current_since, (
        SELECT max(r.updated_on) FROM raw_prices r
        WHERE [r.manufacturer, r.sku, r.distributor] = [o.manufacturer, o.sku, o.distributor]
    ) AS last_listed
    FROM current_offers o
)
SELECT offers.*, count(*) AS missed_loads
FROM offers JOIN (SELECT DISTINCT distributor, updated_on FROM raw_prices) USING (distributor)
WHERE updated_on > current_since AND (last_listed IS NULL OR updated_on > last_listed)
GROUP BY ALL HAVING count(*) >= 2
