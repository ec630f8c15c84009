-- The nearest catalog product of each offered key that is not in the catalog.
WITH product_keys AS (
    SELECT DISTINCT manufacturer, sku FROM product_history WHERE is_current
), folded AS (
    SELECT *, upper(regexp_replace(manufacturer, '[^A-Za-z0-9]', '', 'g')) AS maker,
        ltrim(upper(regexp_replace(sku, '[^A-Za-z0-9]', '', 'g')), '0') AS code
    FROM (
        SELECT *, true AS listed FROM product_keys
        UNION ALL
        SELECT *, false
        FROM (SELECT manufacturer, sku FROM price_history WHERE is_current EXCEPT FROM product_keys)
    )
    WHERE manufacturer IS NOT NULL AND sku IS NOT NULL
), pairs AS (
    SELECT o.manufacturer, o.sku, p.manufacturer AS matched_manufacturer, p.sku AS matched_sku,
        levenshtein(o.code, p.code)::INT AS distance
    FROM (FROM folded WHERE NOT listed) o
    LEFT JOIN (FROM folded WHERE listed AND maker <> '' AND code <> '') p
        ON p.maker = o.maker AND o.code <> '' AND levenshtein(o.code, p.code) <= 1
)
SELECT *, count(distance) OVER (PARTITION BY manufacturer, sku, distance) AS candidates
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY manufacturer, sku ORDER BY distance, matched_manufacturer, matched_sku
) = 1
