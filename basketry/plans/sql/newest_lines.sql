SELECT order_id, product_id, add_to_cart_order, reordered, sent_at
FROM line_messages
QUALIFY row_number() OVER (
    PARTITION BY order_id, add_to_cart_order ORDER BY sent_at DESC, feed_id DESC
) = 1
