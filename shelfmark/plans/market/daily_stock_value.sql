-- Each distributor's stock at the end of every day from January to June 2024.
-- uses: offer_versions
SELECT distributor, midnight::DATE - 1 AS stock_date, count(*) AS offers,
    count(*) FILTER (quantity > 0) AS in_stock_offers,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units,
    coalesce(sum(price * quantity) FILTER (quantity > 0 AND isfinite(price) AND price > 0), 0)
        AS stock_value
FROM offer_versions,
    generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) d(midnight)
WHERE valid_from < midnight AND (next_from IS NULL OR next_from >= midnight)
GROUP BY ALL
