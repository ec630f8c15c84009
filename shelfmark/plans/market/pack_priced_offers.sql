-- The high outliers that are within 30 percent of their median once divided by the pack size.
-- uses: price_outliers, current_products
SELECT manufacturer, sku, distributor, price,
    try_cast(json_extract_string(try_cast(details AS JSON), '$.package.units') AS BIGINT)
        AS pack_units,
    price / nullif(pack_units, 0) AS unit_price, median_price
FROM price_outliers JOIN current_products USING (manufacturer, sku)
WHERE direction = 'high' AND abs(unit_price / median_price - 1) <= 0.3
