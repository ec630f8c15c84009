-- Weekly load statistics per history table.
SELECT table_name, date_trunc('week', start_time)::DATE AS week_start, count(*) AS loads,
    count(*) FILTER (status = 'ERROR') AS errors, sum(records_processed)::BIGINT AS records_processed,
    median(duration) FILTER (status = 'SUCCESS') AS median_seconds,
    max(duration) FILTER (status = 'SUCCESS') AS max_seconds,
    last(error_message ORDER BY start_time, audit_id) FILTER (status = 'ERROR') AS last_error
FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration FROM etl_audit_log)
GROUP BY 1, 2
