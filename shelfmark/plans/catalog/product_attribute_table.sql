-- The scalars in the current products' details, found level by level.
-- uses: current_products
WITH RECURSIVE nodes AS (
    SELECT manufacturer, sku, '' AS pointer, try_cast(details AS JSON) AS node FROM current_products
    WHERE manufacturer IS NOT NULL AND sku IS NOT NULL AND json_valid(details)
    UNION ALL
    SELECT manufacturer, sku, pointer || step, json_extract(node, step)
    FROM (
        SELECT *, '/' || replace(replace(unnest(CASE
            WHEN json_type(node) = 'OBJECT' THEN json_keys(node)
            ELSE range(json_array_length(node)::BIGINT)::VARCHAR[]
        END), '~', '~0'), '/', '~1') AS step
        FROM nodes
    )
), kinds AS (
    SELECT *, json_type(node) AS kind, json_extract_string(node, '$') AS text FROM nodes
)
SELECT manufacturer, sku, pointer AS path,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    CASE WHEN json_type IN ('string', 'boolean') THEN text END AS text_value,
    CASE WHEN json_type = 'number' THEN try_cast(text AS DOUBLE) END AS number_value
FROM kinds WHERE kind NOT IN ('OBJECT', 'ARRAY')
