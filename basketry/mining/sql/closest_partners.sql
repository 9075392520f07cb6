SELECT product_id,
    (row_number() OVER (
        PARTITION BY product_id ORDER BY jaccard DESC, baskets DESC, partner_id
    ))::INT AS rank,
    partner_id, baskets, jaccard
FROM (
    SELECT a AS product_id, b AS partner_id, baskets,
        baskets / (baskets_a + baskets_b - baskets) AS jaccard
    FROM ${mining/shared_baskets}
    WHERE baskets >= 3
)
QUALIFY rank <= 5
