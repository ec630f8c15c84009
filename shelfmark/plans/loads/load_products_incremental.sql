-- The product history after every valid product file is merged.
-- uses: merged_product_files
SELECT * EXCLUDE (closed_by, added_by, inserted_by) FROM merged_product_files
