-- The current products with a key, and whether they were first loaded in March 2024 or later.
-- uses: current_products
SELECT * FROM current_products
JOIN (
    SELECT manufacturer, sku, min(valid_from) >= TIMESTAMP '2024-03-01' AS is_new
    FROM product_history GROUP BY ALL
) USING (manufacturer, sku)
