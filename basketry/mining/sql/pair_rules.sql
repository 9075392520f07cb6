SELECT a AS antecedent_id, b AS consequent_id, baskets, baskets / (FROM basket_total) AS support,
    baskets / baskets_a AS confidence, confidence / (baskets_b / (FROM basket_total)) AS lift
FROM ${mining/shared_baskets}
WHERE baskets >= 5 AND baskets * 10000 >= (FROM basket_total)
