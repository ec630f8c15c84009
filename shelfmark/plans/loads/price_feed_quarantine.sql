-- The price lines that cannot load.
-- uses: shaped_prices
SELECT line_id, file_id, reason, csv_text FROM shaped_prices WHERE reason IS NOT NULL
