WITH rules(rule) AS (VALUES
    ('eval_set'), ('order_number'), ('order_dow'), ('order_hour_of_day'),
    ('days_since_prior_order'), ('add_to_cart_order'), ('reordered'), ('line_file')
),
filed_lines AS (
    SELECT order_id, 'prior' AS eval_set FROM order_products_prior
    UNION ALL SELECT order_id, 'train' FROM order_products_train
),
outcomes(rule, holds) AS (
    SELECT 'eval_set', eval_set IN ('prior', 'train', 'test') FROM basket_orders
    UNION ALL SELECT 'order_number', order_number >= 1 FROM basket_orders
    UNION ALL SELECT 'order_dow', order_dow BETWEEN 0 AND 6 FROM basket_orders
    UNION ALL SELECT 'order_hour_of_day', order_hour_of_day BETWEEN 0 AND 23 FROM basket_orders
    UNION ALL SELECT 'days_since_prior_order',
        isfinite(days_since_prior_order) AND days_since_prior_order >= 0 FROM basket_orders
    UNION ALL SELECT 'add_to_cart_order', add_to_cart_order >= 1 FROM all_lines
    UNION ALL SELECT 'reordered', reordered IN (0, 1) FROM all_lines
    UNION ALL SELECT 'line_file', EXISTS (
        FROM basket_orders known
        WHERE known.order_id = line.order_id AND known.eval_set = line.eval_set
    )
    FROM filed_lines line SEMI JOIN basket_orders USING (order_id)
)
SELECT rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations
FROM rules LEFT JOIN outcomes USING (rule)
GROUP BY rule
