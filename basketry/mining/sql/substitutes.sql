WITH steps AS ${analytics/basket_steps},
dropped AS (
    SELECT user_id, order_id, product_id, aisle_id
    FROM (SELECT *, unnest(previous_items) AS product_id FROM steps)
    JOIN main_aisles USING (product_id)
    WHERE NOT list_contains(items, product_id)
),
added AS (
    SELECT user_id, order_id, product_id, aisle_id
    FROM (SELECT *, unnest(items) AS product_id FROM steps)
    JOIN main_aisles USING (product_id)
    WHERE NOT list_contains(previous_items, product_id)
)
SELECT dropped.product_id AS from_product_id, added.product_id AS to_product_id, aisle_id,
    count(*) AS switches, count(DISTINCT user_id) AS users
FROM dropped JOIN added USING (user_id, order_id, aisle_id)
GROUP BY ALL
HAVING users >= 3
