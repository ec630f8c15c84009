-- The price history after closing, on 1 July 2024, the offers that two lists have left out.
WITH listed AS (
    SELECT * FROM raw_prices WHERE updated_on <= TIMESTAMP '2024-07-01'
), offers AS (
    SELECT [manufacturer, sku, distributor] AS offer, distributor, max(seen) AS last_seen
    FROM (
        SELECT manufacturer, sku, distributor, updated_on AS seen FROM listed
        UNION ALL
        SELECT manufacturer, sku, distributor, valid_from FROM price_history WHERE is_current
    )
    GROUP BY ALL
), expired AS (
    SELECT offer, TIMESTAMP '2024-07-01' AS expired_at
    FROM offers JOIN (SELECT DISTINCT distributor, updated_on FROM listed) USING (distributor)
    WHERE updated_on > last_seen GROUP BY offer HAVING count(*) >= 2
)
SELECT h.* REPLACE (
    CASE WHEN is_current THEN coalesce(expired_at, valid_to) ELSE valid_to END AS valid_to,
    is_current AND expired_at IS NULL AS is_current
)
FROM price_history h LEFT JOIN expired ON offer = [manufacturer, sku, distributor]
