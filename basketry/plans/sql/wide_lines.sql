SELECT order_id, product_id, add_to_cart_order, reordered, user_id, eval_set, order_number,
    order_dow, order_hour_of_day, days_since_prior_order, product_name, aisle_id, aisle,
    department_id, department
FROM fact_lines
JOIN (SELECT DISTINCT * FROM fact_orders) USING (order_id)
JOIN (SELECT DISTINCT * FROM products) USING (product_id)
JOIN (SELECT DISTINCT * FROM aisles) USING (aisle_id)
JOIN (SELECT DISTINCT * FROM departments) USING (department_id)
