-- The audit log after the product files are merged, without end times and error messages.
-- uses: merged_product_files
SELECT * EXCLUDE (end_time, error_message) FROM etl_audit_log
UNION ALL
SELECT (SELECT coalesce(max(audit_id), 0) FROM etl_audit_log)
        + row_number() OVER (ORDER BY load_ts, file_id),
    'products_v2', 'MERGE', CASE WHEN status = 'SUCCESS' THEN records ELSE 0 END,
    (SELECT count(*) FROM merged_product_files WHERE inserted_by = file_id),
    (SELECT count(*) FROM merged_product_files WHERE closed_by = file_id),
    load_ts, status
FROM file_statuses WHERE feed = 'products' AND status <> 'EMPTY'
