SELECT * FROM clean_orders WHERE store_code < 500
