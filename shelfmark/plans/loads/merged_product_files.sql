-- The product history with the file that inserted or closed each row. A row is closed by the first
-- later winner that supersedes it, and a winner is added if no earlier row outlives its file.
-- uses: file_statuses
WITH files AS (
    SELECT *, row_number() OVER (ORDER BY load_ts, file_id) AS turn
    FROM file_statuses WHERE feed = 'products' AND status = 'SUCCESS'
), staged AS (
    SELECT turn, file_id, manufacturer, sku, category, title, details, updated_on,
        load_ts AS valid_from, load_ts AS ingestion_timestamp,
        row_number() OVER (
            PARTITION BY turn, manufacturer, sku
            ORDER BY updated_on DESC, details DESC, category DESC, title DESC
        ) = 1 AS is_current
    FROM shaped_products JOIN files USING (file_id) WHERE reason IS NULL
), candidates AS (
    SELECT *, (
        SELECT min(w.turn) FROM staged w
        WHERE r.is_current AND w.is_current AND w.turn > r.turn
            AND [w.manufacturer, w.sku] = [r.manufacturer, r.sku]
            AND (w.updated_on > r.updated_on
                OR [w.details, w.category, w.title] <> [r.details, r.category, r.title])
    ) AS closing_turn
    FROM (SELECT *, 0 AS turn FROM product_history UNION ALL BY NAME SELECT * FROM staged) r
), outlived AS (
    SELECT *, max(coalesce(closing_turn, 1000000)) FILTER (is_current) OVER (
        PARTITION BY manufacturer, sku ORDER BY turn
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS taken_until
    FROM candidates
)
SELECT manufacturer, sku, category, title, details, updated_on, valid_from,
    coalesce(closer.load_ts, valid_to) AS valid_to, is_current AND closer.turn IS NULL AS is_current,
    ingestion_timestamp, closer.file_id AS closed_by, r.file_id AS added_by,
    CASE WHEN taken_until IS NULL THEN r.file_id END AS inserted_by
FROM outlived r LEFT JOIN files closer ON closer.turn = r.closing_turn
WHERE taken_until IS NULL OR (r.is_current AND taken_until <= r.turn)
