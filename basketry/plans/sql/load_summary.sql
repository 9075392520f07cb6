SELECT 'fact_order' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_ids,
    (SELECT count(*) FROM basket_orders) - count(*) AS rejected_rows,
    count(DISTINCT coalesce(user_range, -1)) AS ranges
FROM ${plans/ranged_orders}
UNION ALL
SELECT 'fact_order_product', count(*), count(DISTINCT order_id),
    (SELECT count(*) FROM all_lines) - count(*), count(DISTINCT coalesce(order_range, -1))
FROM ${plans/ranged_lines}
UNION ALL SELECT 'stg_order', count(*), count(DISTINCT order_id), 0, NULL FROM basket_orders
UNION ALL SELECT 'stg_order_product', count(*), count(DISTINCT order_id), 0, NULL FROM all_lines
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id), 0, NULL FROM products
UNION ALL SELECT 'dim_aisle', count(*), count(DISTINCT aisle_id), 0, NULL FROM aisles
UNION ALL SELECT 'dim_department', count(*), count(DISTINCT department_id), 0, NULL FROM departments
