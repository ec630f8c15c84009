-- Each product with the smallest product that it can reach through shared marks.
WITH RECURSIVE entries AS (
    SELECT [manufacturer, sku] AS product, json_extract(try_cast(details AS JSON), '$.barcode') AS barcode,
        nullif(upper(regexp_replace(manufacturer, '[^A-Za-z0-9]', '', 'g')), '') AS maker,
        nullif(upper(regexp_replace(sku, '[^A-Za-z0-9]', '', 'g')), '') AS code
    FROM product_history WHERE is_current AND manufacturer IS NOT NULL AND sku IS NOT NULL
), marks AS (
    SELECT product, maker || ' ' || code AS mark FROM entries
    UNION
    SELECT product, '#' || nullif(json_extract_string(barcode, '$'), '') FROM entries
    WHERE json_type(barcode) = 'VARCHAR'
), links AS (
    SELECT DISTINCT a.product, b.product AS other FROM marks a JOIN marks b USING (mark)
), reach AS (
    SELECT product, product AS reached FROM entries
    UNION
    SELECT reach.product, other FROM reach JOIN links ON links.product = reached
), clusters AS (
    SELECT product, min(reached) AS root, count(*) AS cluster_size FROM reach GROUP BY product
)
SELECT product[1] AS manufacturer, product[2] AS sku,
    root[1] AS cluster_manufacturer, root[2] AS cluster_sku, cluster_size
FROM clusters
