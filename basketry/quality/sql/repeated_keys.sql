SELECT * FROM (
    SELECT 'line' AS entity, order_id AS id, product_id AS second_id, count(*) AS copies,
        count(DISTINCT t) AS variants
    FROM all_lines t WHERE product_id IS NOT NULL GROUP BY order_id, product_id
    UNION ALL SELECT 'order', order_id, NULL, count(*), count(DISTINCT t)
    FROM basket_orders t GROUP BY order_id
    UNION ALL SELECT 'product', product_id, NULL, count(*), count(DISTINCT t)
    FROM products t GROUP BY product_id
    UNION ALL SELECT 'aisle', aisle_id, NULL, count(*), count(DISTINCT t)
    FROM aisles t GROUP BY aisle_id
    UNION ALL SELECT 'department', department_id, NULL, count(*), count(DISTINCT t)
    FROM departments t GROUP BY department_id
)
WHERE id IS NOT NULL AND copies > 1
