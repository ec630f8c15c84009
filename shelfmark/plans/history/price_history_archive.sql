-- What each tier holds once the versions closed before April 2024 are archived.
SELECT CASE WHEN closed_month IS NULL THEN 'live' ELSE 'archive' END AS tier, closed_month,
    distributor, count(*) AS row_count,
    min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from
FROM (
    SELECT *, CASE
        WHEN NOT is_current AND valid_to < TIMESTAMP '2024-04-01'
        THEN date_trunc('month', valid_to)::DATE
    END AS closed_month
    FROM price_history
)
GROUP BY ALL
