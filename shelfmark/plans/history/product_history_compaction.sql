-- The joined periods of equal content. One begins at each start that no earlier period reaches.
WITH periods AS (
    SELECT *, [manufacturer, sku, category, title, details] AS content,
        CASE WHEN is_current THEN 'infinity'::TIMESTAMP ELSE valid_to END AS ends
    FROM product_history WHERE is_current OR valid_to > valid_from
), beginnings AS (
    SELECT DISTINCT content, valid_from FROM periods p
    WHERE NOT EXISTS (
        FROM periods e
        WHERE e.content = p.content AND e.valid_from < p.valid_from AND e.ends >= p.valid_from
    )
), placed AS (
    SELECT *, (
        SELECT max(b.valid_from) FROM beginnings b
        WHERE b.content = p.content AND b.valid_from <= p.valid_from
    ) AS begins
    FROM periods p
)
SELECT manufacturer, sku, category, title, details, max(updated_on) AS updated_on,
    begins AS valid_from, nullif(max(ends), 'infinity') AS valid_to,
    bool_or(is_current) AS is_current, count(*) AS source_rows
FROM placed GROUP BY manufacturer, sku, category, title, details, begins
