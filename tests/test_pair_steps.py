"""Test that pairs are counted in chunks whose size is independent of the number of baskets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from basketry.operators import pairs
from basketry.sources.scratch import create_local_dataframe
from tests.comparing import to_multiset


def test_small_slices_and_groups_preserve_pair_counts(spark, monkeypatch, configure):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(pairs, "CELLS_PER_SLICE", 70)
    monkeypatch.setattr(pairs, "COUNTS_PER_GROUP", 200)
    original_add_stripes = pairs._add_stripes
    max_group_sizes = []

    def spy_add_stripes(grouped, min_baskets):
        sizes = grouped.groupBy("group").agg(F.sum(F.size("partners"))).collect()
        max_group_sizes.append(max(size for _, size in sizes))
        return original_add_stripes(grouped, min_baskets)

    monkeypatch.setattr(pairs, "_add_stripes", spy_add_stripes)
    rng = Random(1)
    baskets = [sorted(rng.sample(range(1_000), 10)) for _ in range(500)]
    rows = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    result_df = pairs.count_cooccurrences(
        create_local_dataframe(spark, rows, "order_id long, product_id long"), 2
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    assert to_multiset(result_df.select("a", "b", "baskets")) == to_multiset(expected)
    assert max_group_sizes[0] < 600
