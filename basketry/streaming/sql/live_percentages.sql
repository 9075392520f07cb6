SELECT product_id, count(*) AS line_count, round(avg(reordered) * 100, 2) AS reordered_percentage
FROM ${plans/newest_lines}
GROUP BY product_id
