-- Every non-empty price line with its typed columns and the reason why it cannot load.
WITH records AS (
    SELECT text,
        CASE WHEN regexp_full_match(text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),)*') THEN
            list_transform(
                regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            )
        END AS fields
    FROM (SELECT csv_text AS text FROM price_lines UNION SELECT header FROM feed_files)
), picked AS (
    SELECT l.*, f.distributor, f.load_ts AS updated_on,
        list_transform(head.fields, lambda name: lower(name)) AS names,
        len(line.fields) AS field_count,
        line.fields[list_position(names, 'manufacturer')] AS manufacturer,
        line.fields[list_position(names, 'sku')] AS sku,
        line.fields[list_position(names, 'price')] AS price_text,
        line.fields[list_position(names, 'quantity')] AS quantity_text
    FROM price_lines l
    LEFT JOIN feed_files f USING (file_id)
    LEFT JOIN records head ON head.text = f.header
    JOIN records line ON line.text = l.csv_text
    WHERE l.csv_text <> ''
), typed AS (
    SELECT *, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number,
        CASE WHEN regexp_full_match(price_text, number) AND isfinite(try_cast(price_text AS DOUBLE))
            THEN try_cast(price_text AS DOUBLE)
        END AS price,
        CASE WHEN regexp_full_match(quantity_text, number)
            THEN try_cast(try_cast(quantity_text AS DECIMAL(38, 18)) AS BIGINT)
        END AS quantity
    FROM picked
)
SELECT line_id, file_id, csv_text, manufacturer, sku, price, quantity, distributor, updated_on,
    CASE
        WHEN list_has_all(names, ['manufacturer', 'sku', 'price', 'quantity']) IS NOT TRUE
            THEN 'bad_header'
        WHEN field_count IS DISTINCT FROM len(names) THEN 'malformed'
        WHEN price IS NULL AND price_text NOT IN ('NA', 'N/A', 'NaN', 'null') THEN 'bad_price'
        WHEN quantity IS NULL AND quantity_text NOT IN ('NA', 'N/A', 'NaN', 'null')
            THEN 'bad_quantity'
    END AS reason
FROM typed
