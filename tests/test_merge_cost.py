"""A merge shuffles only the rows that its corrections may replace."""

from __future__ import annotations

from basketry.plans.load import create_warehouse_with_fact
from basketry.plans.merge import merge_deliveries, with_provenance
from basketry.schemas import FACT_LINE, LINE_FEED
from basketry.sources.scratch import create_local_dataframe
from tests.comparing import to_multiset
from tests.measuring import force_evaluation, measure_work
from tests.snapshots import make_message, write_uniform_snapshot


def test_merge_does_not_shuffle_unaffected_lines(spark, tmp_path, configure):
    warehouse = create_warehouse_with_fact(
        spark, write_uniform_snapshot(tmp_path, 3_000), FACT_LINE
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    unchanged_rows = to_multiset(
        warehouse.star().lines.filter("order_id != 8 OR add_to_cart_order != 1")
    )
    upsert_rows = [(8, 777, 1, 1), (8, 778, 21, 0)]
    updates = create_local_dataframe(
        spark, [make_message(n, 0, upsert_rows[n]) for n in (0, 1)], LINE_FEED.schema
    )

    def run_merge():
        merge_deliveries(warehouse, FACT_LINE, [updates], fold=True)
        force_evaluation(with_provenance(warehouse.latest(), FACT_LINE))

    assert measure_work(spark, run_merge).shuffled < 1_000
    assert to_multiset(warehouse.star().lines) == unchanged_rows + to_multiset(
        upsert_rows
    )
    origin_counts = (
        with_provenance(warehouse.latest(), FACT_LINE).groupBy("origin").count()
    )
    assert dict(origin_counts.collect()) == {
        "kept": 59_999,
        "updated": 1,
        "inserted": 1,
    }
