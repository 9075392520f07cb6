WITH sales AS (
    SELECT DISTINCT product_id, coalesce(baskets, 0) AS orders
    FROM products LEFT JOIN product_baskets USING (product_id)
    WHERE product_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER best_first AS rank, sum(orders) OVER best_first AS so_far,
        sum(orders) OVER () AS sold
    FROM sales
    WINDOW best_first AS (ORDER BY orders DESC, product_id)
)
SELECT product_id, orders, rank, so_far / nullif(sold, 0) AS cumulative_share,
    CASE
        WHEN orders = 0 THEN 'unsold'
        WHEN (so_far - orders) * 100 < sold * 80 THEN 'A'
        WHEN (so_far - orders) * 100 < sold * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
