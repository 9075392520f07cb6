WITH parts AS (
    SELECT aisle_id, department_id, count(DISTINCT product_id) AS products,
        count(order_id) AS line_count
    FROM (SELECT DISTINCT product_id, aisle_id, department_id FROM products)
    LEFT JOIN fact_lines USING (product_id)
    WHERE product_id IS NOT NULL AND aisle_id IS NOT NULL AND department_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY aisle_id ORDER BY products DESC, department_id) = 1 AS is_main
FROM parts
QUALIFY count(*) OVER (PARTITION BY aisle_id) > 1
