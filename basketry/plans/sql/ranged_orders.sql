SELECT *, if(user_id BETWEEN 0 AND 39999999, user_id // 100000, NULL) AS user_range
FROM fact_orders
