SELECT * FROM ${plans/newest_lines}
UNION ALL BY NAME
SELECT * FROM fact_lines ANTI JOIN line_messages USING (order_id, add_to_cart_order)
