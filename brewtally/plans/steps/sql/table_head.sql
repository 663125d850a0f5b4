SELECT * FROM drink_orders ORDER BY seq LIMIT 5
