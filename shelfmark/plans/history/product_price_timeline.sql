-- The time that product rows and price rows share.
SELECT * FROM (
    SELECT manufacturer, sku, distributor, category, title, price, quantity,
        greatest(p.valid_from, o.valid_from) AS valid_from,
        least(
            CASE WHEN NOT p.is_current THEN p.valid_to END,
            CASE WHEN NOT o.is_current THEN o.valid_to END
        ) AS valid_to
    FROM product_history p JOIN price_history o USING (manufacturer, sku)
    WHERE (p.is_current OR p.valid_to IS NOT NULL) AND (o.is_current OR o.valid_to IS NOT NULL)
)
WHERE valid_to IS NULL OR valid_from < valid_to
