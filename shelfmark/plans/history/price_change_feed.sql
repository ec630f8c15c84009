-- First listings and changes of price or quantity.
-- uses: offer_versions
SELECT manufacturer, sku, distributor, valid_from AS changed_at,
    CASE
        WHEN is_first THEN 'listed'
        WHEN price IS DISTINCT FROM old_price AND quantity IS DISTINCT FROM old_quantity THEN 'both'
        WHEN price IS DISTINCT FROM old_price THEN 'price'
        WHEN quantity IS DISTINCT FROM old_quantity THEN 'quantity'
    END AS change_type,
    old_price, price AS new_price, old_quantity, quantity AS new_quantity,
    CASE WHEN isfinite(price) AND price > 0 AND isfinite(old_price) AND old_price > 0
        THEN price / old_price
    END AS price_ratio
FROM offer_versions WHERE change_type IS NOT NULL
