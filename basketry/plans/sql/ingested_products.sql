SELECT product_id, product_name, aisle_id, department_id
FROM ${plans/typed_records}
WHERE archive = 'catalog' AND entity = 'products'
