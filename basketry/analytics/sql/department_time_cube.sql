SELECT department_id, order_dow, order_hour_of_day, count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS users
FROM fact_lines JOIN fact_orders USING (order_id) JOIN products USING (product_id)
WHERE department_id IS NOT NULL
GROUP BY CUBE (department_id, order_dow, order_hour_of_day)
