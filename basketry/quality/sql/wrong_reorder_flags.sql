SELECT *,
    (rank() OVER (PARTITION BY user_id, product_id ORDER BY order_number) > 1)::BIGINT AS expected
FROM (
    SELECT DISTINCT user_id, order_id, order_number, product_id, reordered
    FROM fact_lines JOIN fact_orders USING (order_id)
)
QUALIFY reordered <> expected
