-- The relations that most statements start from.
WITH all_lines AS (
    SELECT * FROM order_products_prior UNION ALL BY NAME SELECT * FROM order_products_train
),
fact_lines AS (SELECT * FROM all_lines WHERE COLUMNS(*) IS NOT NULL),
fact_orders AS (
    SELECT * FROM basket_orders WHERE COLUMNS(* EXCLUDE (days_since_prior_order)) IS NOT NULL
),
line_messages AS (SELECT * FROM line_feed WHERE COLUMNS(*) IS NOT NULL),
order_messages AS (
    SELECT * FROM order_feed WHERE COLUMNS(* EXCLUDE (days_since_prior_order)) IS NOT NULL
),
basket_items AS (SELECT DISTINCT order_id, product_id FROM fact_lines),
basket_total AS (SELECT count(DISTINCT order_id) FROM fact_lines),
product_baskets AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY ALL),
basket_sequence AS (
    SELECT user_id, order_id,
        row_number() OVER (PARTITION BY user_id ORDER BY min(order_number), order_id) AS position,
        count(*) OVER (PARTITION BY user_id) AS basket_count
    FROM fact_orders SEMI JOIN fact_lines USING (order_id)
    GROUP BY user_id, order_id
),
main_aisles AS (
    SELECT product_id, min(aisle_id) AS aisle_id FROM products WHERE aisle_id NOTNULL GROUP BY ALL
)
