-- The chained monthly price index of each category.
-- uses: monthly_price_moves
SELECT *, 100 * product(monthly_ratio) OVER (PARTITION BY category ORDER BY month_start) AS price_index
FROM (
    SELECT category, month_start, count(*) AS matched_offers, geomean(price_ratio) AS monthly_ratio
    FROM monthly_price_moves WHERE price_ratio BETWEEN 0.25 AND 4 GROUP BY category, month_start
)
