SELECT 'rpt_order_product' AS table_name, count(*) AS row_count,
    count(DISTINCT product_id) AS products, coalesce(sum(num_order), 0)::BIGINT AS order_total
FROM ${plans/user_report}
UNION ALL
SELECT 'rpt_reordered_percentage', count(*),
    count(DISTINCT product_id), coalesce(sum(num_of_order), 0)::BIGINT
FROM ${plans/reorder_report}
