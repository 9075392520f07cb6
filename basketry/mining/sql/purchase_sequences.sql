WITH RECURSIVE bought AS (
    SELECT DISTINCT user_id, product_id, order_number
    FROM fact_lines JOIN fact_orders USING (order_id)
),
buyers AS (SELECT count(DISTINCT user_id) FROM bought),
needed AS (SELECT greatest(10, ((FROM buyers) + 19) // 20)),
common AS (
    SELECT * FROM bought
    QUALIFY count(DISTINCT user_id) OVER (PARTITION BY product_id) >= (FROM needed)
),
followed(user_id, product_ids, completed_at) AS (
    SELECT user_id, [product_id], min(order_number) FROM common GROUP BY user_id, product_id
    UNION ALL
    SELECT user_id, list_append(product_ids, product_id), min(order_number)
    FROM followed JOIN common USING (user_id)
    WHERE order_number > completed_at AND len(product_ids) < 3
    GROUP BY user_id, product_ids, product_id
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (FROM needed)
)
SELECT product_ids, count(*) AS users, count(*) / (FROM buyers) AS support
FROM followed
WHERE len(product_ids) >= 2
GROUP BY product_ids
