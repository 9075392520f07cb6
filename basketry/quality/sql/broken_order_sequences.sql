SELECT user_id, max(order_number) AS last_number,
    greatest(last_number, 0) - count(DISTINCT order_number) FILTER (order_number >= 1)
        AS missing_numbers,
    count(DISTINCT order_number) FILTER (holders > 1) AS clashing_numbers,
    count(DISTINCT order_id) FILTER (
        order_number >= 1 AND (order_number = 1) <> (days_since_prior_order IS NULL)
    ) AS wrong_gaps
FROM (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY user_id, order_number) AS holders
    FROM fact_orders
)
GROUP BY user_id
HAVING greatest(missing_numbers, clashing_numbers, wrong_gaps) > 0
