SELECT DISTINCT store FROM drink_orders
