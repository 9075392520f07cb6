"""A build shuffles each order line once, during the load. Reports shuffle only basket-level rows."""

from __future__ import annotations

import pytest

from basketry.plans import reports
from basketry.plans.elt import build_steps, run_build
from basketry.plans.load import load_star
from basketry.sources.lake import Lake
from tests.comparing import to_multiset
from tests.measuring import measure_work
from tests.snapshots import write_uniform_snapshot

LINE_COUNT = 20_000


@pytest.fixture
def shop(tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return write_uniform_snapshot(tmp_path, LINE_COUNT // 20)


def test_report_counts_are_written_without_reshuffling(
    spark, shop, warehouse, monkeypatch
):
    load_star(spark, shop, warehouse.name)
    metrics = measure_work(
        spark, lambda: reports.rebuild_reports(spark, warehouse.name)
    )
    assert metrics.shuffled < LINE_COUNT / 2
    baseline_rows = to_multiset(warehouse.read(reports.USER_REPORT))
    monkeypatch.setattr(reports, "CARRIED_CATALOG_BYTES", 0)
    reports.rebuild_reports(spark, warehouse.name)
    assert to_multiset(warehouse.read(reports.USER_REPORT)) == baseline_rows


def test_resumed_build_shuffles_order_lines_once(spark, shop, warehouse):
    steps = build_steps(Lake(spark, shop))
    run_build(warehouse, "nightly", dict(list(steps.items())[:4]))
    assert (
        measure_work(spark, lambda: run_build(warehouse, "nightly", steps)).shuffled
        < 1.5 * LINE_COUNT
    )
    assert warehouse.read(reports.REORDER_REPORT).count() == 200
