SELECT seq, store, store_code FROM clean_orders WHERE store_code < 500
