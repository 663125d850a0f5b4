SELECT * EXCLUDE (seq, origin, file_name) FROM drink_orders
