-- Statistics of each column of both raw tables.
WITH cells AS (
    SELECT 'raw_products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_prices', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (price + 0.0 AS price) FROM raw_prices))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT 'raw_products' AS table_name,
        unnest(['manufacturer', 'sku', 'category', 'title', 'details', 'updated_on']) AS column_name
    UNION ALL
    SELECT 'raw_prices',
        unnest(['manufacturer', 'sku', 'price', 'quantity', 'distributor', 'updated_on'])
)
SELECT table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    CASE WHEN column_name NOT IN ('price', 'quantity', 'updated_on')
        THEN coalesce(sum(n) FILTER (replace(cell, ' ', '') = ''), 0)::BIGINT
    END AS blank_count,
    CASE WHEN blank_count IS NOT NULL THEN max(length(cell)) END AS max_length
FROM names LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name
