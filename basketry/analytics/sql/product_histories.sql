WITH bought AS (
    SELECT *,
        position - row_number() OVER (PARTITION BY user_id, product_id ORDER BY position) AS streak
    FROM basket_sequence JOIN basket_items USING (order_id)
),
measured AS (SELECT *, count(*) OVER (PARTITION BY user_id, product_id, streak) AS run FROM bought)
SELECT user_id, product_id, count(*) AS baskets, min(position) AS first_position,
    max(position) AS last_position, basket_count - max(position) AS baskets_since,
    max(run) AS longest_streak, count(*) / (basket_count - min(position) + 1) AS buy_rate
FROM measured
GROUP BY user_id, product_id, basket_count
