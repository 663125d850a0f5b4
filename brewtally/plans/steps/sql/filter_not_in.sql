SELECT * FROM viewing_table WHERE store_code NOT IN (117, 120)
