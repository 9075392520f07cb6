WITH numbered AS (
    SELECT user_id, order_id, min(order_number) AS order_number,
        row_number() OVER (PARTITION BY user_id ORDER BY min(order_number), order_id) AS position,
        max(days_since_prior_order) FILTER (
            isfinite(days_since_prior_order) AND days_since_prior_order >= 0
        ) AS gap_days
    FROM fact_orders
    GROUP BY user_id, order_id
)
SELECT *,
    sum(if(position > 1, coalesce(gap_days, 0), 0)) OVER (PARTITION BY user_id ORDER BY position)
        AS days_since_first
FROM numbered
