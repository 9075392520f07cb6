SELECT *, orders / sum(orders) OVER () AS share
FROM (SELECT order_hour_of_day, count(DISTINCT order_id) AS orders FROM fact_orders GROUP BY ALL)
