WITH merged_orders AS ${plans/merged_orders},
merged_lines AS ${plans/merged_lines}
SELECT * FROM (
    WITH fact_orders AS (FROM merged_orders), fact_lines AS (FROM merged_lines)
    SELECT * FROM ${plans/reorder_report}
)
