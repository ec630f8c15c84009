-- The product updates without a usable price in their seven days.
SELECT * FROM (
    SELECT DISTINCT manufacturer, sku, updated_on,
        greatest(updated_on, TIMESTAMP '2024-04-01') + INTERVAL 7 DAYS AS deadline
    FROM raw_products WHERE manufacturer IS NOT NULL AND sku IS NOT NULL
) u
WHERE NOT EXISTS (
    FROM raw_prices r
    WHERE r.manufacturer = u.manufacturer AND r.sku = u.sku AND isfinite(price) AND price > 0
        AND r.updated_on BETWEEN deadline - INTERVAL 7 DAYS AND deadline
)
