SELECT order_id, list(product_id ORDER BY add_to_cart_order, product_id) AS product_ids,
    count(*) AS line_count, count(*) FILTER (reordered = 1) AS reordered_lines
FROM fact_lines
GROUP BY order_id
