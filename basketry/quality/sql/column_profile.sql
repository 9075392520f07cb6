WITH cells AS (
    SELECT 'basket_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM basket_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_products_prior', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM order_products_prior)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_products_train', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM order_products_train)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'aisles', * FROM (SELECT COLUMNS(*)::VARCHAR FROM aisles)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'departments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM departments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
described AS (
    SELECT 'basket_orders' AS table_name, * FROM (DESCRIBE basket_orders)
    UNION ALL SELECT 'order_products_prior', * FROM (DESCRIBE order_products_prior)
    UNION ALL SELECT 'order_products_train', * FROM (DESCRIBE order_products_train)
    UNION ALL SELECT 'products', * FROM (DESCRIBE products)
    UNION ALL SELECT 'aisles', * FROM (DESCRIBE aisles)
    UNION ALL SELECT 'departments', * FROM (DESCRIBE departments)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    min(if(column_type = 'BIGINT', cell, NULL)::BIGINT) AS min_value,
    max(if(column_type = 'BIGINT', cell, NULL)::BIGINT) AS max_value,
    table_name LIKE '%order%' AND column_name <> 'days_since_prior_order' AS required,
    NOT required OR null_count = 0 AS passed
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
