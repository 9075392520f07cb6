"""Estimates and samples match exact results within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketry.analytics import sketches
from basketry.mining.cart_paths import product_pagerank
from basketry.mining.histories import approx_similar_users
from basketry.plans.sample import count_user_orders_and_lines, is_sampled, write_sample
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import create_local_dataframe
from basketry.sources.warehouse import create_scratch_warehouse
from tests.comparing import to_multiset, fetch_sql_rows
from tests.running import start_cases

PURCHASES_JOIN = "fact_lines JOIN fact_orders USING (order_id)"


def buyers_come_from_stored_sketches(spark, shop):
    star = read_lake_star(spark, shop)
    warehouse = create_scratch_warehouse(spark)
    sketches.store_buyer_sketches(warehouse, star)
    buyer_sketches = warehouse.read(sketches.BUYER_SKETCHES_TABLE)
    level_columns = {
        level: f"{level}_id" for level in ("product", "aisle", "department")
    }
    expected = {
        (level, group): buyers
        for level, column in {**level_columns, "total": "NULL"}.items()
        for group, buyers in fetch_sql_rows(
            f"SELECT {column}, count(DISTINCT user_id) FROM {PURCHASES_JOIN}"
            " JOIN products USING (product_id) GROUP BY 1",
            shop,
        )
        if group is not None or level == "total"
    }
    estimates = sketches.estimate_category_buyers(
        buyer_sketches, star.products
    ).collect()
    assert {row[:2]: row.buyers for row in estimates} == pytest.approx(
        expected, rel=0.05, abs=2
    )

    selected_products = create_local_dataframe(
        spark, [(n,) for n in range(5, 900, 7)], "product_id bigint"
    )
    condition = "product_id IN (FROM range(5, 900, 7))"
    [(buyers,)] = fetch_sql_rows(
        f"SELECT count(DISTINCT user_id) FROM {PURCHASES_JOIN} WHERE {condition}", shop
    )
    assert sketches.estimate_distinct_buyers(
        buyer_sketches, selected_products
    ).first().buyers == pytest.approx(buyers, rel=0.05)


def quantiles_are_within_their_rank_error(spark, shop):
    queries = {
        "products_per_order": "SELECT count(*) FROM basket_items GROUP BY order_id",
        "orders_per_product": "SELECT baskets FROM product_baskets",
        "orders_per_user": "SELECT count(DISTINCT order_id) FROM fact_orders GROUP BY user_id",
    }
    measures = {
        name: np.ravel(fetch_sql_rows(query, shop)) for name, query in queries.items()
    }
    quantiles = sketches.approx_size_quantiles(spark, shop).collect()
    assert len(quantiles) == 5 * sum(len(values) > 0 for values in measures.values())
    for measure, percentile, value in quantiles:
        values, fraction = measures[measure], percentile / 100
        assert value in values
        assert (values <= value).sum() >= (fraction - 0.001) * len(values) - 1
        assert (values < value).sum() <= (fraction + 0.001) * len(values) + 1


def similar_users_are_real_and_few_are_missed(spark, shop):
    query = f"""
        WITH owned AS (
            SELECT user_id, product_id, count(*) OVER (PARTITION BY user_id) AS size
            FROM {PURCHASES_JOIN} GROUP BY user_id, product_id QUALIFY size >= 10
        )
        SELECT a.user_id, b.user_id, count(*), count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM owned a JOIN owned b ON a.product_id = b.product_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5
    """
    expected = to_multiset(fetch_sql_rows(query, shop))
    actual = to_multiset(approx_similar_users(spark, shop))
    assert not actual - expected
    assert len(expected - actual) <= math.ceil(len(expected) / 10)


def centrality_is_the_limit_of_the_walk(spark, shop):
    edges_query = """
        SELECT product_id,
            lead(product_id) OVER (PARTITION BY order_id ORDER BY place, product_id) AS next
        FROM (SELECT DISTINCT order_id, add_to_cart_order AS place, product_id FROM fact_lines)
        QUALIFY next <> product_id
    """
    nodes = sorted(
        node
        for (node,) in fetch_sql_rows("SELECT product_id FROM product_baskets", shop)
    )
    source, target = np.searchsorted(
        nodes, np.reshape(fetch_sql_rows(edges_query, shop), (-1, 2))
    ).T
    edge_weights = 0.85 / np.bincount(source)[source]
    ranks = np.ones(len(nodes))
    for _ in range(200):
        ranks = 1 + np.bincount(target, ranks[source] * edge_weights, len(nodes))
    expected = dict(zip(nodes, ranks / ranks.sum()))
    assert dict(product_pagerank(spark, shop).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def a_sample_holds_whole_histories_and_nothing_else(spark, shop):
    target = create_scratch_warehouse(spark)
    write_sample(read_lake_star(spark, shop), target, share=0.3)
    sample = target.star()
    user_ids = (
        ", ".join({str(row.user_id) for row in sample.orders.collect()}) or "NULL"
    )
    orders_query = f"(FROM fact_orders WHERE user_id IN ({user_ids}))"
    lines_query = f"FROM fact_lines SEMI JOIN {orders_query} USING (order_id)"
    counts_query = f"""
        SELECT user_id, count(*), (
            SELECT count(*) FROM fact_lines
            WHERE order_id IN (SELECT order_id FROM fact_orders WHERE user_id = chosen.user_id)
        )
        FROM {orders_query} chosen GROUP BY user_id
    """
    assert to_multiset(sample.orders) == to_multiset(fetch_sql_rows(orders_query, shop))
    assert to_multiset(sample.lines) == to_multiset(fetch_sql_rows(lines_query, shop))
    assert to_multiset(count_user_orders_and_lines(sample)) == to_multiset(
        fetch_sql_rows(counts_query, shop)
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, messy_shop, larger_shop, empty_shop):
    shops = {"messy": messy_shop, "larger": larger_shop, "empty": empty_shop}
    yield from start_cases(request, lambda claim, shop: claim(spark, shops[shop]))


@pytest.mark.parametrize("shop", ["larger", "messy", "empty"])
@pytest.mark.parametrize(
    "claim",
    [
        centrality_is_the_limit_of_the_walk,
        similar_users_are_real_and_few_are_missed,
        buyers_come_from_stored_sketches,
        quantiles_are_within_their_rank_error,
        a_sample_holds_whole_histories_and_nothing_else,
    ],
)
def test_estimates_and_samples_match_reference(outcomes, request, claim, shop):
    outcomes[request.node.name].result()


@pytest.mark.parametrize("step", [1, 10, 2**32])
def test_sampling_fraction_is_independent_of_user_id_spacing(spark, step):
    users = spark.range(-20_000 * step, 20_000 * step, step).toDF("user_id")
    sampled_users = users.filter(is_sampled(0.1, seed=0))
    assert abs(sampled_users.count() - 4_000) <= 1.2 * math.sqrt(40_000)
    assert sampled_users.filter(is_sampled(0.1, seed=1)).count() == pytest.approx(
        400, abs=80
    )
