WITH depths AS (
    SELECT depth, count(*) AS users_ending
    FROM (SELECT count(DISTINCT order_id) AS depth FROM fact_orders GROUP BY user_id)
    GROUP BY depth
)
SELECT *, (sum(users_ending) OVER (ORDER BY depth DESC))::BIGINT AS users_reaching,
    users_reaching / sum(users_ending) OVER () AS reach_share,
    (users_reaching - users_ending) / users_reaching AS continue_rate
FROM depths
