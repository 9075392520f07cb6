SELECT date_trunc('hour', sent_at) AS window_start,
    count(DISTINCT order_id) FILTER (NOT late) AS orders,
    count(DISTINCT user_id) FILTER (NOT late) AS users,
    count(*) FILTER (late) AS late_messages
FROM (SELECT *, received_at > sent_at + INTERVAL 2 HOUR AS late FROM order_messages)
GROUP BY ALL
