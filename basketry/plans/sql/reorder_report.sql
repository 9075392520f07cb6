SELECT product_id,
    (
        SELECT round(avg(reordered) * 100, 2) FROM fact_lines
        WHERE fact_lines.product_id = report.product_id
    ) AS reordered_percentage,
    product_name,
    sum(num_order)::BIGINT AS num_of_order
FROM ${plans/user_report} report
GROUP BY product_id, product_name
