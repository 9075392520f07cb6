"""Test the candidate rows that the reorder model uses for training and scoring."""

from __future__ import annotations

from basketry.models.reorders import build_reorder_candidates
from basketry.sources.lake import read_lake_star
from tests.comparing import to_multiset
from tests.measuring import force_evaluation, measure_work
from tests.snapshots import order, write_uniform_snapshot, write_snapshot


def test_candidates_are_shuffled_once_even_without_broadcasts(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    star = read_lake_star(spark, write_uniform_snapshot(tmp_path, 1_000))
    metrics = measure_work(
        spark, lambda: force_evaluation(build_reorder_candidates(star))
    )
    assert metrics.shuffled < 2 * build_reorder_candidates(star).count()


def test_repeat_rate_counts_user_product_pair_once_across_target_orders(
    spark, tmp_path
):
    orders = [
        order(1, 1, 1),
        order(2, 1, 2),
        order(3, 1, 3, "train"),
        order(4, 1, 4, "test"),
    ]
    orders += [order(6, 2, 1), order(7, 2, 2), order(4, 3, 1), order(8, 3, 2, "train")]
    lines = [(1, 9, 1, 0), (2, 9, 1, 1), (6, 9, 1, 0), (7, 8, 1, 0), (4, 9, 1, 0)]
    shop = write_snapshot(tmp_path, basket_orders=orders, order_products_prior=lines)
    candidates_df = build_reorder_candidates(read_lake_star(spark, shop))
    expected = [(1, 3, 2, 2 / 12), (1, 4, 2, 2 / 12), (3, 8, None, 2 / 12)]
    assert to_multiset(
        candidates_df.select("user_id", "order_id", "times", "repeat_rate")
    ) == to_multiset(expected)
