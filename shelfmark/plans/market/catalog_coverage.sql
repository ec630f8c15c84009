-- Each manufacturer's SKUs by whether they are in the catalog and whether they are offered.
SELECT manufacturer, count(*) FILTER (listed AND offered) AS offered_products,
    count(*) FILTER (offered IS NULL) AS unoffered_products,
    count(*) FILTER (listed IS NULL) AS orphan_skus,
    offered_products / nullif(count(listed), 0) AS coverage
FROM (SELECT DISTINCT manufacturer, sku, true AS listed FROM product_history WHERE is_current)
FULL JOIN (SELECT DISTINCT manufacturer, sku, true AS offered FROM price_history WHERE is_current)
    USING (manufacturer, sku)
WHERE manufacturer IS NOT NULL AND sku IS NOT NULL
GROUP BY manufacturer
