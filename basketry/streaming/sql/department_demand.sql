WITH windowed AS (
    SELECT order_id, product_id,
        time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM line_messages
)
SELECT window_start, department_id, count(DISTINCT order_id) AS orders,
    count(DISTINCT product_id) AS products
FROM windowed LEFT JOIN (FROM products WHERE department_id IS NOT NULL) USING (product_id)
GROUP BY ALL
