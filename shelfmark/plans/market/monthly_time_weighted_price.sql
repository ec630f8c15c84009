-- Each offer's time-weighted price in the months from January to June 2024.
-- uses: offer_versions
WITH held AS (
    SELECT *, (
        epoch_us(least(next_from, opening + INTERVAL 1 MONTH)) - epoch_us(greatest(valid_from, opening))
    ) / 86400e6 AS days
    FROM offer_versions,
        generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) m(opening)
    WHERE isfinite(price) AND price > 0
)
SELECT manufacturer, sku, distributor, opening::DATE AS month_start, sum(days) AS priced_days,
    sum(price * days) / sum(days) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM held WHERE days > 0 GROUP BY ALL
