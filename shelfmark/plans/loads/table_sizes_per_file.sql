-- Each file's status and audit id, and the sizes of its feed's tables just after it, when all files are tried.
-- uses: merged_price_files, merged_product_files
WITH files AS (
    SELECT *, row_number() OVER (ORDER BY load_ts, file_id) AS turn,
        CASE WHEN status = 'SUCCESS' THEN records END AS loaded
    FROM file_statuses
), versions AS (
    SELECT v.feed, coalesce(adder.turn, 0) AS added, closer.turn AS closed, is_current
    FROM (
        SELECT 'prices' AS feed, added_by, closed_by, is_current FROM merged_price_files WHERE NOT stop_runs
        UNION ALL
        SELECT 'products', added_by, closed_by, is_current FROM merged_product_files
    ) v
    LEFT JOIN files adder ON adder.file_id = added_by
    LEFT JOIN files closer ON closer.file_id = closed_by
)
SELECT file_id, status,
    CASE WHEN feed = 'prices' THEN (SELECT count(*) FROM raw_prices) ELSE (SELECT count(*) FROM raw_products) END
        + coalesce(sum(loaded) OVER so_far, 0)::BIGINT AS raw_rows,
    coalesce(last_value(loaded IGNORE NULLS) OVER so_far, 0) AS staged_rows,
    (SELECT count(*) FROM versions v WHERE v.feed = f.feed AND added <= turn) AS history_rows,
    (SELECT count(*) FROM versions v WHERE v.feed = f.feed AND added <= turn AND (is_current OR closed > turn))
        AS current_rows,
    CASE WHEN status <> 'EMPTY' THEN (SELECT coalesce(max(audit_id), 0) FROM etl_audit_log)
        + count(*) FILTER (status <> 'EMPTY') OVER (ORDER BY turn) END AS audit_id
FROM files f
WINDOW so_far AS (PARTITION BY feed ORDER BY turn)
