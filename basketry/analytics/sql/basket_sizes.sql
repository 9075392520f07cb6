WITH sized AS (
    SELECT count(DISTINCT product_id) AS basket_size, avg((reordered = 1)::INT) AS repeats
    FROM fact_lines GROUP BY order_id
)
SELECT basket_size, count(*) AS baskets, count(*) FILTER (repeats = 1) AS all_reordered,
    count(*) FILTER (repeats = 0) AS none_reordered,
    sum(count(*)) OVER (ORDER BY basket_size) / (FROM basket_total) AS cumulative_share
FROM sized
GROUP BY basket_size
