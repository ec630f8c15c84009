-- The ten steepest cuts and rises of June 2024 in each category.
-- uses: monthly_price_moves
SELECT category, CASE WHEN price_ratio < 1 THEN 'cut' ELSE 'rise' END AS direction,
    row_number() OVER (
        PARTITION BY category, price_ratio < 1
        ORDER BY price_ratio * sign(1 - price_ratio), manufacturer, sku, distributor
    )::INT AS move_rank,
    manufacturer, sku, distributor, old_price, new_price, price_ratio
FROM monthly_price_moves WHERE month_start = DATE '2024-06-01' AND price_ratio <> 1
QUALIFY move_rank <= 10
