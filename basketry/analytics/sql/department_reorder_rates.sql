SELECT department_id, department, count(*) AS line_count,
    round(avg(reordered) * 100, 2) AS reordered_percentage
FROM fact_lines
JOIN (
    SELECT DISTINCT product_id, department_id, department
    FROM products JOIN departments USING (department_id)
) USING (product_id)
GROUP BY ALL
