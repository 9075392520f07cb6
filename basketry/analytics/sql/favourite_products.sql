WITH repeated AS (
    SELECT user_id, product_id, count(DISTINCT order_id) AS orders,
        max(order_number) AS last_order_number
    FROM fact_lines JOIN fact_orders USING (order_id) SEMI JOIN products USING (product_id)
    GROUP BY ALL
    HAVING count(DISTINCT order_id) >= 2
)
SELECT user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY orders DESC, last_order_number DESC, product_id
    ))::INT AS rank,
    product_id, orders, last_order_number
FROM repeated
QUALIFY rank <= 10
