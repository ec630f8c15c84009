-- The end of the walk from each superseded product, taken one pointer at a time.
-- uses: current_products
WITH RECURSIVE products AS (
    SELECT manufacturer, sku,
        CASE WHEN json_type(pointer) = 'VARCHAR' THEN json_extract_string(pointer, '$') END AS target
    FROM (
        SELECT *, json_extract(try_cast(details AS JSON), '$.replaced_by') AS pointer
        FROM current_products WHERE manufacturer IS NOT NULL AND sku IS NOT NULL
    )
), walks AS (
    SELECT manufacturer, sku, [sku] AS visited, target FROM products WHERE target IS NOT NULL
    UNION ALL
    SELECT w.manufacturer, w.sku, list_append(visited, p.sku), p.target
    FROM walks w JOIN products p ON p.manufacturer = w.manufacturer AND p.sku = w.target
    WHERE NOT list_contains(visited, p.sku)
)
SELECT manufacturer, sku,
    CASE WHEN target IS NULL THEN 'resolved' WHEN list_contains(visited, target) THEN 'cycle'
        ELSE 'dangling'
    END AS status,
    CASE WHEN status <> 'cycle' THEN visited[-1] END AS final_sku,
    CASE WHEN status <> 'cycle' THEN len(visited) - 1 END AS hops
FROM walks
QUALIFY row_number() OVER (PARTITION BY manufacturer, sku ORDER BY len(visited) DESC) = 1
