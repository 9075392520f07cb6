SELECT *, 'kept' AS origin FROM fact_orders ANTI JOIN order_messages USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, sent_at, received_at),
    if(order_id IN (SELECT order_id FROM fact_orders), 'updated', 'inserted') AS origin
FROM order_messages
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, feed_id DESC) = 1
