-- The products that get a predicted category.
-- uses: dated_products
SELECT manufacturer, sku, category FROM dated_products WHERE is_new OR coalesce(category, '') = ''
