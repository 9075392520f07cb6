WITH old_side AS (
    SELECT * REPLACE (coalesce(product_name, '') AS product_name)
    FROM products WHERE product_id IS NOT NULL
),
new_side AS (SELECT * FROM ${plans/ingested_products} WHERE product_id IS NOT NULL)
SELECT 'old' AS side, *,
    if(product_id IN (SELECT product_id FROM new_side), 'changed', 'removed') AS change
FROM (FROM old_side EXCEPT FROM new_side)
UNION ALL
SELECT 'new', *, if(product_id IN (SELECT product_id FROM old_side), 'changed', 'added')
FROM (FROM new_side EXCEPT FROM old_side)
