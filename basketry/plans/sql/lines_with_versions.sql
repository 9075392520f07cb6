SELECT feed_id, sent_at, order_id, line.product_id, version, product_name, aisle_id, department_id,
    is_current
FROM line_messages line
LEFT JOIN ${plans/product_versions} held
    ON line.product_id = held.product_id
    AND (valid_from IS NULL OR valid_from <= sent_at)
    AND (valid_to IS NULL OR valid_to > sent_at)
