SELECT *, cume_dist() OVER (ORDER BY orders) AS activity_percentile
FROM (
    SELECT user_id, count(DISTINCT owner.order_id) AS orders, count(product_id) AS line_count,
        count(DISTINCT product_id) AS products,
        count(product_id) / nullif(count(DISTINCT line.order_id), 0) AS lines_per_order,
        avg(reordered) AS reorder_rate
    FROM (SELECT DISTINCT user_id, order_id FROM fact_orders) owner
    LEFT JOIN fact_lines line ON line.order_id = owner.order_id
    GROUP BY user_id
)
