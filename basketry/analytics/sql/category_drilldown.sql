SELECT
    CASE grouping(department_id, aisle_id, product_id)
        WHEN 0 THEN 'product' WHEN 1 THEN 'aisle' WHEN 3 THEN 'department' ELSE 'total'
    END AS level,
    department_id, aisle_id, product_id, count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products
FROM fact_lines JOIN fact_orders USING (order_id) JOIN products USING (product_id)
GROUP BY ROLLUP (department_id, aisle_id, product_id)
