WITH waits AS (
    SELECT product_id,
        days_since_first - lag(days_since_first) OVER (
            PARTITION BY user_id, product_id ORDER BY position
        ) AS wait
    FROM ${analytics/order_timelines} JOIN basket_items USING (order_id)
)
SELECT product_id, count(*) AS intervals, avg(wait) AS mean_days, median(wait) AS median_days
FROM waits
WHERE wait IS NOT NULL
GROUP BY product_id
