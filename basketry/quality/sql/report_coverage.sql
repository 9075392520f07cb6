WITH shelved AS (
    SELECT product_id
    FROM products JOIN aisles USING (aisle_id) JOIN departments USING (department_id)
),
classed AS (
    SELECT product_id, reordered, CASE
        WHEN NOT EXISTS (FROM fact_orders WHERE order_id = line.order_id) THEN 'no_order'
        WHEN NOT EXISTS (FROM products WHERE product_id = line.product_id) THEN 'no_product'
        WHEN NOT EXISTS (FROM shelved WHERE product_id = line.product_id) THEN 'no_shelf'
        ELSE 'reported'
    END AS fate
    FROM fact_lines line
)
SELECT product_id, count(*) AS line_count,
    count(*) FILTER (fate = 'no_order') AS no_order,
    count(*) FILTER (fate = 'no_product') AS no_product,
    count(*) FILTER (fate = 'no_shelf') AS no_shelf,
    count(*) FILTER (fate = 'reported') AS reported,
    avg(reordered) AS rate_all,
    avg(reordered) FILTER (fate = 'reported') AS rate_reported
FROM classed
GROUP BY product_id
