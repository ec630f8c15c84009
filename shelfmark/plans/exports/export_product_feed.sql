-- The current products with valid details, as they come back from JSON.
-- uses: current_products
SELECT manufacturer, sku, category, title,
    regexp_replace(
        json_normalize(try_cast(details AS JSON)), '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g'
    ) AS details,
    updated_on
FROM current_products WHERE json_valid(details)
