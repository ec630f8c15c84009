-- The rows that each audited load inserted and closed.
-- uses: audited_histories
WITH closed AS (
    SELECT audit_id, business_key FROM etl_audit_log JOIN audited_histories USING (table_name)
    WHERE status = 'SUCCESS' AND valid_to BETWEEN start_time AND end_time
), added AS (
    SELECT audit_id, business_key FROM etl_audit_log JOIN audited_histories USING (table_name)
    WHERE status = 'SUCCESS' AND valid_from BETWEEN start_time AND end_time
), inserted AS (
    SELECT * FROM added ANTI JOIN closed USING (audit_id, business_key)
)
SELECT audit_id, table_name, status,
    (SELECT count(*) FROM inserted WHERE audit_id = a.audit_id) AS records_inserted,
    (SELECT count(*) FROM closed WHERE audit_id = a.audit_id) AS records_updated
FROM etl_audit_log a
