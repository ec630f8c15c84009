-- The SKUs of several manufacturers, with their price rows.
WITH shared AS (
    SELECT sku, list(DISTINCT manufacturer) AS makers FROM raw_products
    WHERE sku IS NOT NULL AND manufacturer IS NOT NULL GROUP BY sku HAVING len(makers) >= 2
)
SELECT sku, len(makers) AS manufacturers,
    list_min(makers) AS first_manufacturer, list_max(makers) AS last_manufacturer,
    count(r.sku) AS price_rows,
    count(r.sku) FILTER (list_contains(makers, manufacturer) IS NOT TRUE) AS unassigned_price_rows
FROM shared LEFT JOIN raw_prices r USING (sku) GROUP BY sku, makers
