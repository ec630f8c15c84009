-- The price history with the file that inserted or closed each row, once with failures that stop
-- nothing and once with failures that stop their runs. A row is closed by the first later winner
-- that differs from it, and a winner is added if no earlier row outlives its file.
-- uses: file_statuses
WITH files AS (
    SELECT *, row_number() OVER (ORDER BY load_ts, file_id) AS turn,
        bool_or(status = 'ERROR') OVER (PARTITION BY run_id ORDER BY load_ts, file_id) AS stopped
    FROM file_statuses WHERE feed = 'prices'
), winners AS (
    SELECT stop_runs, turn, file_id, manufacturer, sku, price, quantity, f.distributor, updated_on,
        load_ts AS valid_from, true AS is_current, load_ts AS ingestion_timestamp
    FROM shaped_prices JOIN files f USING (file_id), unnest([false, true]) modes(stop_runs)
    WHERE status = 'SUCCESS' AND NOT (stop_runs AND stopped)
    QUALIFY row_number() OVER (
        PARTITION BY stop_runs, turn, manufacturer, sku ORDER BY price DESC, quantity DESC
    ) = 1
), candidates AS (
    SELECT *, (
        SELECT min(w.turn) FROM winners w
        WHERE r.is_current AND w.stop_runs = r.stop_runs AND w.turn > r.turn
            AND [w.manufacturer, w.sku, w.distributor] = [r.manufacturer, r.sku, r.distributor]
            AND (w.price IS DISTINCT FROM r.price OR w.quantity IS DISTINCT FROM r.quantity)
    ) AS closing_turn
    FROM (
        SELECT *, 0 AS turn FROM price_history, unnest([false, true]) modes(stop_runs)
        UNION ALL BY NAME SELECT * FROM winners
    ) r
), outlived AS (
    SELECT *, max(coalesce(closing_turn, 1000000)) FILTER (is_current) OVER (
        PARTITION BY stop_runs, manufacturer, sku, distributor ORDER BY turn
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS taken_until
    FROM candidates
)
SELECT manufacturer, sku, price, quantity, r.distributor, updated_on, valid_from,
    coalesce(closer.load_ts, valid_to) AS valid_to, is_current AND closer.turn IS NULL AS is_current,
    ingestion_timestamp, stop_runs, closer.file_id AS closed_by, r.file_id AS added_by,
    CASE WHEN taken_until IS NULL THEN r.file_id END AS inserted_by
FROM outlived r LEFT JOIN files closer ON closer.turn = r.closing_turn
WHERE coalesce(taken_until, 0) <= r.turn
