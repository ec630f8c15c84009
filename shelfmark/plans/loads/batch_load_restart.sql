-- How each file is settled when runs are started again past their failed files.
-- uses: file_statuses
SELECT file_id,
    CASE status WHEN 'SUCCESS' THEN 'loaded' WHEN 'EMPTY' THEN 'empty' ELSE 'failed' END AS outcome,
    (1 + count(*) FILTER (status = 'ERROR') OVER (
        PARTITION BY run_id ORDER BY feed DESC, load_ts, file_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))::INT AS attempt,
    CASE WHEN status = 'SUCCESS' THEN records ELSE 0 END AS rows_appended
FROM file_statuses
