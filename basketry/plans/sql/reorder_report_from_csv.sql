WITH records AS ${plans/typed_records},
fact_orders AS (
    SELECT * FROM records
    WHERE entity = 'orders'
        AND COLUMNS(['order_id', 'user_id', 'order_number', 'order_dow', 'order_hour_of_day'])
            IS NOT NULL
),
fact_lines AS (
    SELECT * FROM records
    WHERE COLUMNS(['order_id', 'product_id', 'add_to_cart_order', 'reordered']) IS NOT NULL
),
products AS (SELECT * FROM records WHERE entity = 'products'),
aisles AS (SELECT * FROM records WHERE entity = 'aisles'),
departments AS (SELECT * FROM records WHERE entity = 'departments')
SELECT * FROM ${plans/reorder_report}
