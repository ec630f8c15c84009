-- Distributor effects on the log price after ten alternations with the product effects.
-- uses: priced_offers
WITH RECURSIVE contested AS (
    SELECT manufacturer, sku, distributor, ln(price) AS y FROM priced_offers
    QUALIFY count(*) OVER (PARTITION BY manufacturer, sku) >= 2
), effects AS (
    SELECT 0 AS iteration, distributor, count(*) AS offers, 0::DOUBLE AS effect
    FROM contested GROUP BY distributor
    UNION ALL
    SELECT iteration + 1, distributor, count(*), avg(y - product_effect)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY manufacturer, sku) AS product_effect
        FROM contested JOIN effects USING (distributor) WHERE iteration < 10
    )
    GROUP BY iteration, distributor
)
SELECT distributor, offers, exp(effect - avg(effect) OVER ()) AS price_level
FROM effects WHERE iteration = 10
