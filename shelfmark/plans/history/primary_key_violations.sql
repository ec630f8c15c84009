-- The declared key values that several rows hold.
-- uses: both_histories
SELECT history, manufacturer, sku, distributor, valid_from,
    count(*) AS row_count, count(*) FILTER (is_current) AS current_rows
FROM both_histories GROUP BY ALL HAVING count(*) > 1
