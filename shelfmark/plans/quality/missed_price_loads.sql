-- The pauses of at least one and a half times the median interval between a distributor's deliveries.
WITH loads AS (
    SELECT distributor, updated_on, max(updated_on) OVER () AS last_of_all,
        (epoch_us(updated_on) - epoch_us(lag(updated_on) OVER (PARTITION BY distributor ORDER BY updated_on)))
            / 1e6 / 86400 AS waited
    FROM (SELECT DISTINCT distributor, updated_on FROM raw_prices)
), deliveries AS (
    FROM loads
    QUALIFY waited IS NULL
        OR waited >= least(2, quantile_disc(waited, 0.875) OVER (PARTITION BY distributor) / 4)
), pauses AS (
    SELECT distributor, updated_on AS last_load,
        lead(updated_on) OVER (PARTITION BY distributor ORDER BY updated_on) AS next_load,
        (epoch_us(coalesce(next_load, last_of_all)) - epoch_us(updated_on)) / 1e6 / 86400 AS days
    FROM deliveries
)
SELECT distributor, last_load, next_load,
    quantile_disc(days, 0.5) FILTER (next_load IS NOT NULL) OVER (PARTITION BY distributor)
        AS usual_days,
    floor(days / usual_days - 0.5)::BIGINT AS missed_loads
FROM pauses QUALIFY missed_loads > 0
