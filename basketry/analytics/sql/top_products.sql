SELECT (row_number() OVER (ORDER BY num_of_order DESC, product_id, product_name))::INT AS rank,
    product_id, product_name, num_of_order, reordered_percentage
FROM ${plans/reorder_report}
QUALIFY rank <= 10
