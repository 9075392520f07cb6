SELECT a AS product_a, b AS product_b, baskets
FROM ${mining/shared_baskets}
WHERE a < b AND baskets * 500 >= (FROM basket_total)
