WITH bought AS (
    SELECT *, lead(position) OVER (PARTITION BY user_id, product_id ORDER BY position) AS again
    FROM basket_sequence JOIN basket_items USING (order_id)
)
SELECT product_id, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (again IS NOT NULL) AS repeat_buyers,
    count(*) FILTER (position < basket_count) AS chances,
    count(*) FILTER (again = position + 1) AS kept,
    kept / nullif(chances, 0) AS next_basket_rate
FROM bought
GROUP BY product_id
