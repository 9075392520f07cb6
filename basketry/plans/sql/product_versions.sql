WITH states AS (
    SELECT product_id, product_name, aisle_id, department_id, NULL AS sent_at
    FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY product_name, aisle_id, department_id
    ) = 1
    UNION ALL
    SELECT product_id, product_name, aisle_id, department_id, sent_at
    FROM product_feed
    QUALIFY row_number() OVER (PARTITION BY product_id, sent_at ORDER BY feed_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    WHERE product_id IS NOT NULL
    WINDOW history AS (PARTITION BY product_id ORDER BY sent_at NULLS FIRST)
    QUALIFY row_number() OVER history = 1
        OR product_name IS DISTINCT FROM lag(product_name) OVER history
        OR aisle_id IS DISTINCT FROM lag(aisle_id) OVER history
        OR department_id IS DISTINCT FROM lag(department_id) OVER history
)
SELECT product_id, (row_number() OVER history)::INT AS version, product_name, aisle_id,
    department_id, sent_at AS valid_from, lead(sent_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY sent_at NULLS FIRST)
