-- The loads in which most offers differ from their product's usual price by the same power of ten.
WITH listings AS (
    SELECT manufacturer, sku, distributor, updated_on, max(price) AS price FROM raw_prices
    WHERE isfinite(price) AND price > 0 GROUP BY ALL
), usual AS (
    SELECT manufacturer, sku, quantile_disc(own_price, 0.5) AS usual_price
    FROM (
        SELECT manufacturer, sku, distributor, quantile_disc(price, 0.25) AS own_price
        FROM listings GROUP BY ALL
    )
    GROUP BY ALL
), votes AS (
    SELECT distributor, updated_on, count(*) OVER (PARTITION BY distributor, updated_on) AS offers,
        floor(log10(price) + 0.5 - log10(usual_price)) AS shift
    FROM listings JOIN usual USING (manufacturer, sku)
)
SELECT distributor, updated_on, pow(10, shift) AS factor, offers, count(*) AS shifted_offers
FROM votes WHERE shift <> 0 GROUP BY ALL HAVING count(*) > offers / 2
