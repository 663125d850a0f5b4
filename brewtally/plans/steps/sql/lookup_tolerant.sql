SELECT store, count(*) AS row_count, likely_code
FROM (SELECT store FROM store_goals UNION ALL SELECT store FROM drink_orders)
LEFT JOIN loose_store_names ON spelling = @stripped(store) GROUP BY ALL
