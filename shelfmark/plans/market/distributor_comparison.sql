-- Every two distributors on the products that they share.
-- uses: priced_offers
WITH offers AS (SELECT *, count(*) OVER (PARTITION BY distributor) AS products FROM priced_offers)
SELECT a.distributor AS distributor_a, b.distributor AS distributor_b, count(*) AS shared_products,
    count(*) FILTER (a.price < b.price) AS a_cheaper, count(*) FILTER (b.price < a.price) AS b_cheaper,
    count(*) / (a.products + b.products - count(*)) AS overlap,
    exp(avg(ln(a.price / b.price))) AS price_ratio
FROM offers a JOIN offers b USING (manufacturer, sku)
WHERE a.distributor < b.distributor
GROUP BY a.distributor, b.distributor, a.products, b.products
