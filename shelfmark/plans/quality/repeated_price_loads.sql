-- The loads whose sorted content equals that of an earlier load of their distributor.
SELECT distributor, updated_on,
    min(updated_on) OVER (PARTITION BY distributor, content) AS first_loaded_at,
    len(content) AS row_count
FROM (
    SELECT distributor, updated_on,
        list_sort(list(struct_pack(manufacturer, sku, price, quantity))) AS content
    FROM raw_prices GROUP BY ALL
)
QUALIFY updated_on > first_loaded_at
