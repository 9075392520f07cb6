-- Every ordered pair of products that share a basket.
SELECT one.product_id AS a, other.product_id AS b, count(*) AS baskets,
    of_a.baskets AS baskets_a, of_b.baskets AS baskets_b
FROM basket_items one
JOIN basket_items other ON other.order_id = one.order_id AND other.product_id <> one.product_id
JOIN product_baskets of_a ON of_a.product_id = one.product_id
JOIN product_baskets of_b ON of_b.product_id = other.product_id
GROUP BY ALL
