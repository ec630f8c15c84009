-- The price history as it stood on 1 June 2024.
SELECT * REPLACE (
    CASE WHEN valid_to <= TIMESTAMP '2024-06-01' THEN valid_to END AS valid_to,
    is_current OR (valid_to > TIMESTAMP '2024-06-01') IS TRUE AS is_current
)
FROM price_history WHERE valid_from <= TIMESTAMP '2024-06-01'
