"""Test that a refresh shuffles the stored counts once, plus only the fact rows it may change."""

from __future__ import annotations

from basketry.operators import sieve
from basketry.plans.refresh import refresh_reports
from basketry.plans.reports import USER_REPORT, create_warehouse_with_reports
from basketry.schemas import LINE_FEED, ORDER_FEED
from basketry.sources.scratch import create_local_dataframe
from tests.comparing import to_multiset
from tests.measuring import measure_work
from tests.snapshots import EDGE_IDS, make_message, order, write_uniform_snapshot


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    inserted_ids = [(id_value,) for id_value in [*EDGE_IDS, None]]
    df = create_local_dataframe(
        spark, [*inserted_ids, *((n,) for n in range(1, 500))], "id bigint"
    )
    bloom_filter = sieve.BloomFilter.of(
        create_local_dataframe(spark, inserted_ids, "id bigint"), "id"
    )
    matched = to_multiset(bloom_filter.passing(df))
    unmatched = to_multiset(bloom_filter.others(df))
    assert to_multiset(inserted_ids).keys() < matched.keys() and len(unmatched) > 400
    assert matched + unmatched == to_multiset(df)


def test_refresh_shuffle_volume_is_close_to_report_size(spark, tmp_path, configure):
    warehouse = create_warehouse_with_reports(
        spark, write_uniform_snapshot(tmp_path, 1_000)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    orders_df = create_local_dataframe(
        spark, [make_message(1, 0, order(3, 77))], ORDER_FEED.schema
    )
    lines_df = create_local_dataframe(
        spark, [make_message(1, 0, (8, 5, 1, 1))], LINE_FEED.schema
    )
    metrics = measure_work(
        spark, lambda: refresh_reports(warehouse, orders_df, lines_df)
    )
    assert metrics.shuffled < 1.5 * warehouse.read(USER_REPORT).count()
