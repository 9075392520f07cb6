SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS total_users,
    (SELECT count(*) FROM fact_lines) AS total_lines,
    (SELECT round(avg(reordered) * 100, 2) FROM fact_lines) AS reordered_percentage
FROM fact_orders
