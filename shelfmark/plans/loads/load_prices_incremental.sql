-- The price history after every valid price file is merged.
-- uses: merged_price_files
SELECT * EXCLUDE (stop_runs, closed_by, added_by, inserted_by) FROM merged_price_files WHERE NOT stop_runs
