-- The distinct products listed over four weeks, per distributor and overall.
WITH listings AS (
    SELECT DISTINCT unnest([distributor, NULL]) AS distributor, manufacturer, sku,
        date_trunc('week', updated_on)::DATE AS week_start
    FROM raw_prices WHERE manufacturer IS NOT NULL AND sku IS NOT NULL
)
SELECT w.distributor, w.week_start, count(DISTINCT [manufacturer, sku]) AS products
FROM (SELECT DISTINCT distributor, week_start FROM listings) w
JOIN listings l ON l.distributor IS NOT DISTINCT FROM w.distributor
    AND l.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY ALL
