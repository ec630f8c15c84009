-- The fields and top-level attributes that differ between successive product versions.
WITH versions AS (
    SELECT manufacturer, sku, valid_from AS changed_at, {
        'category': category, 'title': title, 'details': details,
        'object': CASE WHEN json_valid(details) THEN
            CASE WHEN json_type(details) = 'OBJECT' THEN details::JSON END
        END
    } AS later
    FROM product_history WHERE is_current OR valid_to IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY manufacturer, sku, valid_from
        ORDER BY updated_on DESC, details DESC, category DESC, title DESC
    ) = 1
), steps AS (
    SELECT *, lag(later) OVER (PARTITION BY manufacturer, sku ORDER BY changed_at) AS earlier
    FROM versions QUALIFY earlier IS NOT NULL
), attributes AS (
    SELECT *, list_transform([earlier.object, later.object], lambda side: regexp_replace(
        json_normalize(json_extract(side, '/' || replace(replace(name, '~', '~0'), '/', '~1'))),
        '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g'
    )) AS sides
    FROM (
        SELECT *, unnest(list_distinct(json_keys(earlier.object) || json_keys(later.object))) AS name
        FROM steps WHERE earlier.object IS NOT NULL AND later.object IS NOT NULL
    )
)
SELECT * FROM (
    SELECT manufacturer, sku, changed_at,
        'category' AS field, earlier.category AS old_value, later.category AS new_value
    FROM steps
    UNION ALL
    SELECT manufacturer, sku, changed_at, 'title', earlier.title, later.title FROM steps
    UNION ALL
    SELECT manufacturer, sku, changed_at, 'details', earlier.details, later.details
    FROM steps WHERE earlier.object IS NULL OR later.object IS NULL
    UNION ALL
    SELECT manufacturer, sku, changed_at, 'details.' || name, sides[1], sides[2] FROM attributes
)
WHERE old_value IS DISTINCT FROM new_value
