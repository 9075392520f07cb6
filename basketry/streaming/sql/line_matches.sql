SELECT line.feed_id AS line_feed_id, owner.feed_id AS order_feed_id, line.order_id, product_id,
    user_id
FROM line_messages line
LEFT JOIN order_messages owner ON owner.order_id = line.order_id
    AND owner.sent_at BETWEEN line.sent_at - INTERVAL 1 HOUR AND line.sent_at + INTERVAL 1 HOUR
