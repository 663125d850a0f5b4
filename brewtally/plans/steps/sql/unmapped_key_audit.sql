SELECT store, count(*) AS row_count FROM lookup_store_code
WHERE store IS NOT NULL AND coalesce(store_code, 0) = 0 GROUP BY ALL
