-- The change times that lie within no successful load.
-- uses: audited_histories
WITH moments AS (
    SELECT table_name, changed_at, count(*) FILTER (bound = 'valid_from') AS rows_added,
        count(*) FILTER (bound = 'valid_to') AS rows_closed
    FROM audited_histories UNPIVOT (changed_at FOR bound IN (valid_from, valid_to))
    GROUP BY ALL
)
SELECT * FROM moments m
WHERE NOT EXISTS (
    FROM etl_audit_log a
    WHERE a.table_name = m.table_name AND status = 'SUCCESS'
        AND changed_at BETWEEN start_time AND end_time
)
