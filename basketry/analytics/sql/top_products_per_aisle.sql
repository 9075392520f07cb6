WITH items AS (
    SELECT DISTINCT order_id, product_id, aisle_id
    FROM basket_items JOIN products USING (product_id)
),
sales AS (SELECT aisle_id, product_id, count(*) AS orders FROM items GROUP BY ALL),
aisle_visits AS (SELECT aisle_id, count(DISTINCT order_id) AS visits FROM items GROUP BY ALL)
SELECT aisle_id,
    (row_number() OVER (PARTITION BY aisle_id ORDER BY orders DESC, product_id))::INT AS rank,
    product_id, orders, orders / visits AS aisle_share
FROM sales JOIN aisle_visits USING (aisle_id)
QUALIFY rank <= 5
