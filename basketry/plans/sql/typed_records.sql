SELECT archive, entity,
    nullif(field['order_id'], '')::BIGINT AS order_id,
    nullif(field['user_id'], '')::BIGINT AS user_id,
    field['eval_set'] AS eval_set,
    nullif(field['order_number'], '')::BIGINT AS order_number,
    nullif(field['order_dow'], '')::BIGINT AS order_dow,
    nullif(field['order_hour_of_day'], '')::BIGINT AS order_hour_of_day,
    nullif(field['days_since_prior_order'], '')::DOUBLE AS days_since_prior_order,
    nullif(field['product_id'], '')::BIGINT AS product_id,
    nullif(field['add_to_cart_order'], '')::BIGINT AS add_to_cart_order,
    nullif(field['reordered'], '')::BIGINT AS reordered,
    field['product_name'] AS product_name,
    nullif(field['aisle_id'], '')::BIGINT AS aisle_id,
    field['aisle'] AS aisle,
    nullif(field['department_id'], '')::BIGINT AS department_id,
    field['department'] AS department
FROM ${plans/loaded_records}
