-- The keys with gaps, overlaps or not exactly one current row.
-- uses: both_histories
WITH ended AS (
    SELECT *, CASE WHEN is_current THEN 'infinity'::TIMESTAMP ELSE valid_to END AS ends
    FROM both_histories
), neighbours AS (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY history, manufacturer, sku, distributor, ends IS NULL ORDER BY valid_from, ends
    ) AS next_from
    FROM ended
)
SELECT history, manufacturer, sku, distributor, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (ends < next_from) AS gap_count, count(*) FILTER (ends > next_from) AS overlap_count
FROM neighbours GROUP BY ALL HAVING current_rows <> 1 OR gap_count > 0 OR overlap_count > 0
