WITH attempts AS (
    SELECT offered.received_at::DATE AS delivery_day, count(*) AS rows_offered,
        count(*) - count(complete.sent_at) AS bad_rows
    FROM order_feed offered LEFT JOIN order_messages complete USING (feed_id)
    GROUP BY ALL
)
SELECT *, bad_rows = 0 AS loaded,
    coalesce(
        last_value(if(bad_rows = 0, rows_offered, NULL) IGNORE NULLS) OVER (ORDER BY delivery_day),
        0
    ) AS table_rows
FROM attempts
