SELECT store, count(*) AS row_count, @stripped(store) AS trimmed FROM drink_orders GROUP BY store
