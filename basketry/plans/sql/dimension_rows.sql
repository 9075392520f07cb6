SELECT 'dim_product' AS table_name, product_id AS id, product_name AS name, aisle_id, department_id
FROM products
UNION ALL SELECT 'dim_aisle', aisle_id, aisle, NULL, NULL FROM aisles
UNION ALL SELECT 'dim_department', department_id, department, NULL, NULL FROM departments
