"""Compare operators with brute-force results, using inputs that trigger their large-data plans."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import graph, minhash, pairs
from basketry.operators.bitsets import members, build_bitsets
from basketry.operators.factorize import fit_column_factors
from basketry.operators.graph import connected_components, pagerank
from basketry.operators.minhash import find_similar_sets
from basketry.operators.nearest import exact_top_k, approximate_top_k
from basketry.operators.scans import Scan, block_scan, window_scan
from basketry.operators.skew import apply_by_group_size, find_skewed_keys, salted_join
from basketry.sources.scratch import create_local_dataframe
from tests.comparing import to_multiset
from tests.measuring import largest_task_share
from tests.snapshots import EDGE_IDS


def test_only_keys_above_threshold_are_skewed(spark):
    keys_df = spark.range(900_000).selectExpr("if(id % 3 = 0, -7, id % 50) AS key")
    assert list(find_skewed_keys(keys_df, "key")) == [-7]
    assert not find_skewed_keys(keys_df.filter("key >= 0"), "key")


def test_all_rows_use_skew_plan_when_too_many_keys_are_skewed(spark, as_if_huge):
    keys_df = spark.range(30_000).selectExpr("id % 1500 AS key")
    result_df = apply_by_group_size(
        keys_df, "key", lambda df: df.limit(0), lambda df: df
    )
    assert result_df.count() == 30_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, as_if_huge, how):
    fact_df = spark.range(600).selectExpr("if(id < 500, 0, id) AS key", "id")
    lookup_df = create_local_dataframe(
        spark, [(0, "a"), (0, "b"), (555, "c"), (9, "d")], "key bigint, tag string"
    )
    joined_df = salted_join(
        fact_df, lookup_df, "key", find_skewed_keys(fact_df, "key"), how
    )
    assert to_multiset(joined_df) == to_multiset(fact_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.25


def test_salted_join_preserves_rows_when_too_many_keys_are_skewed(spark, as_if_huge):
    fact_df = spark.range(30_000).selectExpr("id % 1500 AS key")
    lookup_df = spark.range(1_400).toDF("key")
    assert (
        salted_join(fact_df, lookup_df, "key", find_skewed_keys(fact_df, "key")).count()
        == 28_000
    )


def test_block_scan_matches_window_scan_without_partition_skew(spark, as_if_huge):
    df = spark.range(400).selectExpr(
        "if(id < 300, 0, id % 7) AS key",
        "hash(id) AS place",
        "id",
        "nullif(id % 3, 0) AS label",
    )
    value, label = F.col("id"), F.col("label")
    scan = Scan(
        ["key"],
        ["place"],
        running={"so_far": value},
        total={"all": value},
        lowest={"least": value},
        previous={"before": label},
        following={"after": label},
    )
    result_df = block_scan(df, scan)
    assert to_multiset(result_df) == to_multiset(window_scan(df, scan))
    assert largest_task_share(result_df) < 0.5


def test_bitsets_round_trip_edge_case_ids_and_null(spark):
    rows = [
        (n % 2, value)
        for n, value in enumerate([*EDGE_IDS, None, 31, 32, -1, -32, -33])
    ]
    bitsets_df = build_bitsets(
        create_local_dataframe(spark, rows * 2, "key int, id bigint"), "key", "id"
    )
    assert to_multiset(members(bitsets_df, "id")) == to_multiset(rows)


@pytest.mark.parametrize(
    ("min_baskets", "giant_size"), [(1, 1_000), (3, 1_000), (3, 70)]
)
def test_cooccurrence_counts_match_brute_force(
    spark, monkeypatch, min_baskets, giant_size
):
    monkeypatch.setattr(pairs, "CELLS_PER_STEP", 500)
    rng = Random(1)
    products = [*range(1, 150), *EDGE_IDS]
    baskets = [rng.choices(products, k=size) for size in [400, 300, 200, 1, *[6] * 200]]
    lines = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    item_counts = Counter(product for basket in baskets for product in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    lines_df = create_local_dataframe(
        spark, lines, "order_id bigint, product_id bigint"
    )
    result_df = pairs.count_cooccurrences(lines_df, min_baskets, giant_size)
    assert to_multiset(
        result_df.select("a", "b", "baskets", "baskets_a", "baskets_b")
    ) == to_multiset(expected)


def test_connected_components_merges_long_shuffled_chain(spark):
    chain = Random(2).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (2, -3), (-3, 1), (7, 7)]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "source bigint, target bigint")
    )
    assert dict(result_df.collect()) == dict.fromkeys(chain, 100) | dict.fromkeys(
        [1, 2, -3], -3
    )


@pytest.mark.parametrize("most_to_broadcast", [1_000, 10])
def test_pagerank_is_within_tolerance_of_exact_solution(
    spark, monkeypatch, most_to_broadcast
):
    monkeypatch.setattr(graph, "MOST_NODES_TO_BROADCAST", most_to_broadcast)
    rng, num_nodes = Random(3), 30
    # Nodes 26 and 27 form a cycle with no exit, 28 is a dangling node and 29 is isolated.
    weights = {tuple(rng.sample(range(26), 2)): rng.randint(1, 50) for _ in range(70)}
    weights |= {(0, 26): 9, (26, 27): 1, (27, 26): 1, (1, 28): 9}
    transitions = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        transitions[edge] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    edge_rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_local_dataframe(
        spark, edge_rows, "source bigint, target bigint, weight bigint"
    )
    scores = dict(pagerank(spark.range(num_nodes).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_similar_sets_have_exact_scores_and_high_recall_with_many_duplicates(spark):
    rng, sets = Random(4), [set(EDGE_IDS)] * 150
    sets += [{*EDGE_IDS, 5_000 + n % 140} for n in range(143)]
    for _ in range(100):
        pool = rng.sample(range(1, 3_000), 40)
        sets += [set(pool[:30]), set(pool[10:]), set(pool[17:])]
    overlaps = {
        (a, b): (len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
    }
    expected = {
        (*pair, *overlap) for pair, overlap in overlaps.items() if overlap[1] >= 0.5
    }
    sets_df = create_local_dataframe(
        spark, list(enumerate(map(list, sets))), "id bigint, members array<bigint>"
    )
    actual = to_multiset(find_similar_sets(sets_df, 0.5))
    assert actual.keys() <= expected and max(actual.values()) == 1
    assert len(expected - actual.keys()) <= 8


def test_oversized_buckets_are_split_without_losing_similar_sets(spark, monkeypatch):
    monkeypatch.setattr(minhash, "FULL_BUCKET", 4)
    # All sets share 12 items, so Jaccard similarity is 1/3 across generated pairs and 0.6 within a pair.
    rng, sets = Random(8), []
    for _ in range(150):
        pair_items = rng.sample(range(100, 100_000), 18)
        sets += [[*range(12), *pair_items[:12]], [*range(12), *pair_items[6:]]]
    sets_df = create_local_dataframe(
        spark, list(enumerate(sets)), "id bigint, members array<bigint>"
    )
    actual = to_multiset(find_similar_sets(sets_df, 0.5))
    assert (
        actual.keys() <= {(n, n + 1, 18, 0.6) for n in range(0, 300, 2)}
        and len(actual) >= 147
    )


@pytest.mark.parametrize("shard_size", [1_000, 40])
def test_exact_top_k_breaks_ties_by_lowest_item_id(spark, shard_size):
    items_df = spark.range(600).selectExpr(
        "id AS item", "array(1D, double(id)) AS vector"
    )
    query_df = spark.range(1).selectExpr(
        "id", "array(1D, 0D) AS vector", "array(1L) AS excluded"
    )
    result_df = exact_top_k(query_df, items_df, 3, shard_size).select("rank", "item")
    assert to_multiset(result_df) == to_multiset([(1, 0), (2, 2), (3, 3)])


def test_approximate_top_k_has_high_recall(spark):
    vectors = np.random.default_rng(9).normal(size=(3_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6].tolist()
    items_df = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), "item long, vector array<double>"
    )
    queries_df = items_df.selectExpr("item AS id", "vector", "array(item) AS excluded")
    matches = approximate_top_k(queries_df, items_df, 5).collect()
    assert len({(row.id, row.item) for row in matches}) == len(matches) == 15_000
    assert np.mean([row.item in nearest[row.id] for row in matches]) >= 0.97


@pytest.mark.parametrize("shard_size", [1_000, 40])
def test_exact_top_k_matches_brute_force(spark, shard_size):
    rng = np.random.default_rng(5)
    query_vectors = rng.normal(size=(60, 4))
    item_vectors = rng.normal(size=(700, 4))
    scores = query_vectors @ item_vectors.T
    ranking = np.argsort(-scores, axis=1).tolist()
    # Each query excludes its top two items, except the last, which excludes all but one item.
    offsets = [2] * 59 + [699]
    queries = [
        (n, query_vectors[n].tolist(), [-1, *ranking[n][:offset]])
        for n, offset in enumerate(offsets)
    ]
    result_df = exact_top_k(
        create_local_dataframe(
            spark, queries, "id bigint, vector array<double>, excluded array<bigint>"
        ),
        create_local_dataframe(
            spark,
            list(enumerate(item_vectors.tolist())),
            "item bigint, vector array<double>",
        ),
        3,
        shard_size,
    )
    assert {row[:3]: row.score for row in result_df.collect()} == pytest.approx(
        {
            (n, rank, item): scores[n, item]
            for n, offset in enumerate(offsets)
            for rank, item in enumerate(ranking[n][offset : offset + 3], start=1)
        }
    )


def test_column_factors_match_top_singular_vectors(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(40, 3)) @ np.diag([9, 5, 2]) @ rng.normal(size=(3, 25))
    entries = [(*index, float(weight)) for index, weight in np.ndenumerate(matrix)]
    factors = fit_column_factors(
        create_local_dataframe(spark, entries, "row long, column long, weight double"),
        4,
    )
    actual = np.array([vector for _, vector in sorted(factors.vectors.collect())])
    assert np.abs(np.linalg.svd(matrix).Vh[:3] @ actual) == pytest.approx(
        np.eye(3, 4), abs=1e-6
    )
    assert not actual[:, 3].any()
