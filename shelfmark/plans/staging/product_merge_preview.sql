-- Each product's outcome if the staged products were merged.
-- uses: ranked_staged_products, current_products
WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY manufacturer, sku) AS staged_rows
    FROM ranked_staged_products QUALIFY wins
), matched AS (
    SELECT coalesce(n.manufacturer, o.manufacturer) AS manufacturer, coalesce(n.sku, o.sku) AS sku,
        o.is_current, coalesce(staged_rows, 0) AS staged_rows, n.updated_on > o.updated_on AS is_newer,
        CASE WHEN is_newer IS NOT NULL THEN n.category IS DISTINCT FROM o.category END
            AS category_changed,
        CASE WHEN is_newer IS NOT NULL THEN n.title IS DISTINCT FROM o.title END AS title_changed,
        n.details <> o.details AS details_changed
    FROM winners n FULL JOIN current_products o ON [n.manufacturer, n.sku] = [o.manufacturer, o.sku]
)
SELECT manufacturer, sku,
    CASE
        WHEN is_current IS NULL THEN 'new'
        WHEN staged_rows = 0 THEN 'absent'
        WHEN is_newer OR category_changed OR title_changed OR details_changed THEN 'changed'
        ELSE 'unchanged'
    END AS outcome,
    staged_rows, is_newer, category_changed, title_changed, details_changed
FROM matched
