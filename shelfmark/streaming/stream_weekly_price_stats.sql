-- Weekly statistics of the distinct price rows of each manufacturer.
SELECT manufacturer, date_trunc('week', updated_on)::DATE AS week_start, count(*) AS price_rows,
    count(*) FILTER (quantity <= 0) AS out_of_stock_rows,
    min(usable) AS min_price, max(usable) AS max_price, avg(usable) AS avg_price
FROM (
    SELECT DISTINCT *, CASE WHEN isfinite(price) AND price > 0 THEN price END AS usable FROM raw_prices
)
GROUP BY ALL
