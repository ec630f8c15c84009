-- Each price file's status, audit id and counts when a failure stops its run.
-- uses: merged_price_files
WITH files AS (
    SELECT file_id, load_ts, records,
        CASE WHEN bool_or(status = 'ERROR') OVER (
            PARTITION BY run_id ORDER BY load_ts, file_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) THEN 'SKIPPED' ELSE status END AS status
    FROM file_statuses WHERE feed = 'prices'
), audited AS (
    SELECT file_id,
        (SELECT coalesce(max(audit_id), 0) FROM etl_audit_log)
            + row_number() OVER (ORDER BY load_ts, file_id) AS audit_id,
        CASE WHEN status = 'SUCCESS' THEN records ELSE 0 END AS records_processed,
        (SELECT count(*) FROM merged_price_files WHERE stop_runs AND inserted_by = file_id)
            AS records_inserted,
        (SELECT count(*) FROM merged_price_files WHERE stop_runs AND closed_by = file_id)
            AS records_updated
    FROM files WHERE status IN ('SUCCESS', 'ERROR')
)
SELECT file_id, status, audited.* EXCLUDE (file_id) FROM files LEFT JOIN audited USING (file_id)
