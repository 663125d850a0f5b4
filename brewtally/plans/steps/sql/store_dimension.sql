SELECT store_code, store, count(seq) AS order_rows
FROM stores LEFT JOIN drink_orders USING (store) GROUP BY ALL
