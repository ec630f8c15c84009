-- Fault counts and the usual length of each price load.
WITH conflicts AS (
    SELECT distributor, updated_on FROM (SELECT DISTINCT * FROM raw_prices)
    GROUP BY distributor, updated_on, manufacturer, sku HAVING count(*) > 1
), loads AS (
    SELECT distributor, updated_on, count(*) AS row_count,
        count(*) FILTER (manufacturer IS NULL OR sku IS NULL) AS keyless_rows,
        count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) AS bad_price_rows,
        count(*) FILTER (quantity IS NULL OR quantity < 0) AS bad_quantity_rows
    FROM raw_prices GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM conflicts c WHERE c.distributor = l.distributor AND c.updated_on = l.updated_on)
        AS conflicting_keys,
    median(row_count) OVER (
        PARTITION BY distributor ORDER BY updated_on ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS usual_rows,
    (row_count < usual_rows / 2) IS TRUE AS is_short
FROM loads l
