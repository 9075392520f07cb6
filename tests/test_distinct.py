"""Distinct row counts are exact and avoid shuffling most rows."""

from __future__ import annotations

import math

from basketry.operators.distinct import compute_row_counts
from basketry.sources.scratch import create_local_dataframe
from tests.measuring import measure_work

SCHEMA = "order_id bigint, place bigint, amount double"


def test_counts_are_exact_with_duplicates_key_collisions_and_nulls(spark):
    rows = [
        (1, 1, 1.0),
        (1, 2, 1.0),
        (2, 1, 1.0),
        (2, 1, 2.0),
        (3, 1, 1.0),
        (3, 65, 1.0),
    ]
    rows += [(4, -1, 0.0), (4, -1, -0.0), *[(5, None, math.nan), (None, 1, None)] * 2]
    assert compute_row_counts(
        create_local_dataframe(spark, rows, SCHEMA), "order_id", "place"
    ) == (12, 9, 5)
    assert compute_row_counts(
        create_local_dataframe(spark, [], SCHEMA), "order_id", "place"
    ) == (0, 0, 0)


def test_shuffles_full_rows_only_for_orders_with_possible_duplicates(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = spark.range(20_000).selectExpr("id DIV 20 AS order_id", "id % 20 AS place")
    df = lines.union(lines.filter("order_id = 7"))
    results = []
    metrics = measure_work(
        spark, lambda: results.append(compute_row_counts(df, "order_id", "place"))
    )
    assert results == [(20_020, 20_000, 1_000)] and metrics.shuffled < 2_000
