-- What the history of an uninterrupted load shows of each price file.
-- uses: load_prices_incremental
SELECT file_id,
    count(*) FILTER (valid_from = load_ts) AS versions_added,
    count(*) FILTER (valid_from = load_ts AND is_current) AS still_current,
    count(*) FILTER (valid_to = load_ts) AS versions_closed,
    (status = 'SUCCESS')::BIGINT AS success_audits
FROM file_statuses f
LEFT JOIN load_prices_incremental h ON h.distributor IS NOT DISTINCT FROM f.distributor
WHERE feed = 'prices'
GROUP BY file_id, status
