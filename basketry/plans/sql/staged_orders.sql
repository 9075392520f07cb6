SELECT * FROM basket_orders
