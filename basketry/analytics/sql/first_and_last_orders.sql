SELECT user_id,
    first(order_id ORDER BY order_number, order_id) AS first_order_id,
    min(order_number) AS first_order_number,
    last(order_id ORDER BY order_number, order_id) AS last_order_id,
    max(order_number) AS last_order_number,
    count(DISTINCT order_id) AS orders
FROM fact_orders
GROUP BY user_id
