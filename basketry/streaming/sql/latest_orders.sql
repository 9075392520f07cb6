SELECT user_id, order_id, order_number, order_dow, order_hour_of_day, sent_at,
    count(DISTINCT order_id) OVER (PARTITION BY user_id) AS orders_seen
FROM order_messages
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY order_number DESC, sent_at DESC, feed_id DESC
) = 1
