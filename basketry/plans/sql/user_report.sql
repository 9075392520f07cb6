SELECT item.product_id, product.product_name, shelf.aisle, shelf.aisle_id, section.department,
    section.department_id, owner.user_id, count(DISTINCT item.order_id) AS num_order
FROM fact_lines item
JOIN fact_orders owner ON owner.order_id = item.order_id
JOIN products product ON product.product_id = item.product_id
JOIN aisles shelf ON shelf.aisle_id = product.aisle_id
JOIN departments section ON section.department_id = product.department_id
GROUP BY ALL
