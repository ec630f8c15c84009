-- Arrays give back the same products as JSON Lines.
-- uses: export_product_feed
SELECT * FROM export_product_feed
