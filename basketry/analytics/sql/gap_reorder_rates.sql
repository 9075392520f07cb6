WITH gaps AS (
    SELECT DISTINCT order_id,
        CASE WHEN isfinite(days_since_prior_order) AND days_since_prior_order >= 0
            THEN floor(least(days_since_prior_order, 30))::INT
        END AS gap_days
    FROM fact_orders
)
SELECT gap_days, count(DISTINCT order_id) AS orders, count(reordered) AS line_count,
    avg(reordered) AS reorder_rate
FROM gaps LEFT JOIN fact_lines USING (order_id)
GROUP BY gap_days
