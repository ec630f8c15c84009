-- The product records that cannot load.
-- uses: shaped_products
SELECT record_id, file_id, reason, missing_keys, json_text
FROM shaped_products WHERE reason IS NOT NULL
