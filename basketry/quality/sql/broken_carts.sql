SELECT order_id, max(place) AS last_position,
    greatest(last_position, 0) - count(*) FILTER (place >= 1) AS missing_positions,
    count(*) FILTER (holders > 1) AS clashing_positions,
    count(*) FILTER (place < 1) AS invalid_positions
FROM (
    SELECT order_id, add_to_cart_order AS place, count(DISTINCT product_id) AS holders
    FROM fact_lines GROUP BY ALL
)
GROUP BY order_id
HAVING greatest(missing_positions, clashing_positions, invalid_positions) > 0
