SELECT relation, missing_id, count(*) AS row_count
FROM (
    SELECT 'line_order' AS relation, order_id AS missing_id
    FROM all_lines ANTI JOIN basket_orders USING (order_id)
    UNION ALL SELECT 'line_product', product_id
    FROM all_lines ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'product_aisle', aisle_id
    FROM products ANTI JOIN aisles USING (aisle_id)
    UNION ALL SELECT 'product_department', department_id
    FROM products ANTI JOIN departments USING (department_id)
    UNION ALL SELECT 'order_line', order_id
    FROM basket_orders ANTI JOIN all_lines USING (order_id) WHERE eval_set IN ('prior', 'train')
)
GROUP BY ALL
