WITH RECURSIVE needed AS (SELECT greatest(30, ((FROM basket_total) + 499) // 500)),
items AS (
    SELECT * FROM basket_items QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
),
occurrences(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM items
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN items USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (FROM needed)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets,
    count(*) / (FROM basket_total) AS support
FROM occurrences
GROUP BY product_ids
