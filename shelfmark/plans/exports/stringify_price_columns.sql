-- The raw prices with their time as text.
SELECT * REPLACE (strftime(updated_on, '%Y-%m-%d %H:%M:%S.%f') AS updated_on) FROM raw_prices
