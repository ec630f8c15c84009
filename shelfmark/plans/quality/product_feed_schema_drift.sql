-- The keys and JSON types of each product file.
WITH objects AS (
    SELECT file_id, load_ts, json_text, count(*) OVER (PARTITION BY file_id) AS total
    FROM product_records JOIN feed_files USING (file_id)
    WHERE feed = 'products'
        AND CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' END
), counted AS (
    SELECT file_id, load_ts, total, member.key AS json_key,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type,
        count(*) AS records
    FROM objects, json_each(json_text) member GROUP BY ALL
)
SELECT file_id, json_key, json_type, records, records / total AS share,
    row_number() OVER (PARTITION BY json_key, json_type ORDER BY load_ts, file_id) = 1 AS is_new
FROM counted
