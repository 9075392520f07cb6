SELECT *, if(order_id BETWEEN 0 AND 39999999, order_id // 100000, NULL) AS order_range
FROM fact_lines
