SELECT department_id, department, count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS users
FROM fact_lines
JOIN fact_orders USING (order_id)
JOIN products USING (product_id)
JOIN departments USING (department_id)
GROUP BY ALL
