SELECT add_to_cart_order, count(*) AS line_count, count(DISTINCT order_id) AS orders,
    count(DISTINCT product_id) AS products, avg(reordered) AS reorder_rate
FROM fact_lines
GROUP BY add_to_cart_order
