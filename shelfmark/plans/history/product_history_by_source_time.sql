-- One version per product and source time.
SELECT manufacturer, sku, category, title, details, updated_on AS valid_from,
    lead(updated_on) OVER product AS valid_to, valid_to IS NULL AS is_current,
    row_number() OVER product AS version_no
FROM (
    SELECT * FROM raw_products
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, updated_on ORDER BY details DESC, category DESC, title DESC
    ) = 1
)
WINDOW product AS (PARTITION BY manufacturer, sku ORDER BY updated_on)
