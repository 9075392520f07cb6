SELECT table_name, id_range, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(id) AS min_id, max(id) AS max_id,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM (
    SELECT 'fact_order' AS table_name, user_range AS id_range, user_id AS id
    FROM ${plans/ranged_orders}
    UNION ALL SELECT 'fact_order_product', order_range, order_id FROM ${plans/ranged_lines}
)
GROUP BY table_name, id_range
