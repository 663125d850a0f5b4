SELECT seq, store, store_code FROM drink_orders LEFT JOIN stores USING (store)
