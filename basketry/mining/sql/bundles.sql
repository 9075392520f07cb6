WITH RECURSIVE strong AS (
    SELECT a, b FROM ${mining/shared_baskets}
    WHERE baskets >= 5 AND baskets * 5 >= greatest(baskets_a, baskets_b)
),
reach(a, b) AS (
    SELECT a, b FROM strong
    UNION SELECT reach.a, strong.b FROM reach JOIN strong ON strong.a = reach.b
)
SELECT a AS product_id, min(b) AS bundle_id, count(*) AS bundle_size,
    (SELECT count(*) FROM strong WHERE strong.a = reach.a) AS links
FROM reach
GROUP BY a
