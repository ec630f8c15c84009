-- Whether each expected file would load, and with how many records.
-- uses: file_statuses
SELECT file_id, feed, status, CASE WHEN status = 'SUCCESS' THEN records ELSE 0 END AS records
FROM file_statuses
