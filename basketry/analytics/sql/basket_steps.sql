-- Each basket beside the same user's previous one.
WITH filled AS (
    SELECT user_id, order_id, position, list(product_id) AS items
    FROM basket_sequence JOIN basket_items USING (order_id)
    GROUP BY ALL
)
SELECT later.user_id, later.order_id, earlier.order_id AS previous_order_id, later.items,
    earlier.items AS previous_items
FROM filled later
JOIN filled earlier ON earlier.user_id = later.user_id AND earlier.position = later.position - 1
