-- Each product's greatest accepted record.
-- uses: shaped_products
SELECT manufacturer, sku, category, title, details, updated_on,
    count(*) OVER (PARTITION BY manufacturer, sku) AS records_seen
FROM shaped_products WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY manufacturer, sku ORDER BY updated_on DESC, details DESC, category DESC, title DESC
) = 1
