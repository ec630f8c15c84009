-- The product versions that are older at the source than one loaded before them.
SELECT manufacturer, sku, valid_from, updated_on,
    max(updated_on) OVER (
        PARTITION BY manufacturer, sku ORDER BY valid_from
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen,
    is_current
FROM (
    SELECT * FROM product_history WHERE is_current OR valid_to IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, valid_from ORDER BY updated_on DESC, is_current DESC
    ) = 1
)
QUALIFY updated_on < newest_seen
