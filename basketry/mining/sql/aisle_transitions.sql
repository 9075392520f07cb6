WITH steps AS (
    SELECT aisle_id AS from_aisle_id,
        lead(aisle_id) OVER (PARTITION BY order_id ORDER BY add_to_cart_order, product_id)
            AS to_aisle_id
    FROM (SELECT DISTINCT order_id, add_to_cart_order, product_id FROM fact_lines)
    JOIN main_aisles USING (product_id)
)
SELECT from_aisle_id, to_aisle_id, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_aisle_id) AS probability
FROM steps
WHERE to_aisle_id IS NOT NULL
GROUP BY from_aisle_id, to_aisle_id
