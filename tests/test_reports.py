"""Test both reports against hand-calculated results, and the builds that persist them."""

from __future__ import annotations

import re

import pytest

from basketry.errors import MissingTableError, RequiredValueError
from basketry.plans import reports
from basketry.plans.elt import build_steps, build_summary, run_build, run_elt
from basketry.plans.load import create_warehouse_with_fact
from basketry.plans.reports import REORDER_REPORT, USER_REPORT
from basketry.schemas import FACT_LINE, FACT_ORDER, ORDERS
from basketry.sources.lake import Lake
from tests.comparing import to_multiset
from tests.snapshots import order, write_files, write_snapshot

# Order 9 and product 300 are orphan keys, product 500 has no sales, and order 2 has two lines for apples.
PRIOR = [(1, 100, 1, 0), (1, 200, 2, 0), (1, 300, 3, 1), (2, 100, 1, 1), (2, 100, 2, 1)]
TRAIN = [(3, 100, 1, 0), (3, 200, 2, 1), (3, 600, 3, 1), (9, 200, 1, 1), (9, 400, 2, 1)]
SHOP = {
    "order_products_prior": PRIOR,
    "order_products_train": TRAIN,
    "basket_orders": [order(1, 10), order(2, 10, 2), order(3, 20)],
    "products": [
        (100, "Apple", 1, 1),
        (200, "Bread", 2, 2),
        (400, "Dates", 1, 1),
        (500, "Eggs", 2, 2),
        (600, None, 1, 1),
    ],
    "aisles": [(1, "fruit"), (2, "bakery")],
    "departments": [(1, "produce"), (2, "pantry")],
}
USER_ROWS = [
    (100, "Apple", "fruit", 1, "produce", 1, 10, 2),
    (100, "Apple", "fruit", 1, "produce", 1, 20, 1),
    (200, "Bread", "bakery", 2, "pantry", 2, 10, 1),
    (200, "Bread", "bakery", 2, "pantry", 2, 20, 1),
    (600, None, "fruit", 1, "produce", 1, 20, 1),
]
REORDER_ROWS = [
    (100, 50.0, "Apple", 3),
    (200, 66.67, "Bread", 2),
    (600, 100.0, None, 1),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("by_hand"), **SHOP)


def read_stored_reports(warehouse):
    views = (f"{warehouse.name}.{name}" for name in (USER_REPORT, REORDER_REPORT))
    return [
        to_multiset(warehouse.spark.table(view).drop(FACT_ORDER.range_column))
        for view in views
    ]


def fail(*_):
    raise OSError("disk full")


def test_orphan_line_counts_only_in_reorder_percentage(spark, shop):
    assert to_multiset(reports.rpt_order_product(spark, shop)) == to_multiset(USER_ROWS)
    assert to_multiset(reports.rpt_reordered_percentage(spark, shop)) == to_multiset(
        REORDER_ROWS
    )


def test_duplicates_are_ignored_but_second_product_name_adds_row(spark, tmp_path):
    duplicated_tables = {name: rows * 2 for name, rows in SHOP.items()}
    duplicated_tables["products"].append((100, "Red apple", 1, 1))
    report_df = reports.rpt_reordered_percentage(
        spark, write_snapshot(tmp_path, **duplicated_tables)
    )
    assert to_multiset(report_df) == to_multiset(
        [*REORDER_ROWS, (100, 50.0, "Red apple", 3)]
    )


def test_large_reports_shuffle_facts_as_ids_without_python_udfs(
    spark, as_if_huge, shop, capsys
):
    reports.rpt_reordered_percentage(spark, shop).explain()
    plan = capsys.readouterr().out
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
    assert "partial_collect_set" in plan
    assert "PushedFilters: [IsNotNull(order_id)" in plan


def test_failed_rebuild_preserves_both_stored_reports(spark, shop, monkeypatch):
    warehouse = reports.create_warehouse_with_reports(spark, shop)
    previous_release = warehouse.latest()
    monkeypatch.setattr(reports, "store_reorder_report", fail)
    with pytest.raises(OSError, match="disk full"):
        reports.rebuild_reports(spark, warehouse.name)
    assert warehouse.latest() == previous_release
    assert read_stored_reports(warehouse) == [
        to_multiset(USER_ROWS),
        to_multiset(REORDER_ROWS),
    ]


def test_reports_require_complete_star_schema(spark, shop):
    with pytest.raises(MissingTableError, match="fact_order_product"):
        reports.rebuild_reports(
            spark, create_warehouse_with_fact(spark, shop, FACT_ORDER).name
        )


def test_failed_stage_skips_downstream_stages(spark, warehouse, tmp_path):
    missing_user_csv = ",".join(ORDERS.schema.names) + "\n1,,prior,1,0,8,\n"
    landing_dir = write_files(tmp_path / "landing", {"orders.csv": missing_user_csv})
    with pytest.raises(RequiredValueError):
        run_elt(spark, landing_dir, str(tmp_path / "lake"), warehouse.name, strict=True)
    assert Lake(spark, str(tmp_path / "lake")).read(ORDERS).count() == 1
    assert not warehouse.latest().tables


def test_build_resumes_from_failed_step_after_exhausting_retries(
    spark, warehouse, shop
):
    steps = build_steps(Lake(spark, shop))
    attempts = []

    def write_then_fail(txn):
        attempts.append(steps[FACT_LINE.name](txn))
        fail()

    with pytest.raises(OSError, match="disk full"):
        run_build(
            warehouse,
            "monday",
            {**steps, FACT_LINE.name: write_then_fail},
            retry_delay=0,
        )
    committed_tables = warehouse.latest().tables
    assert len(attempts) == 2
    assert not {FACT_LINE.name, USER_REPORT} & committed_tables.keys()
    assert not spark.catalog.tableExists(f"{warehouse.name}.{FACT_LINE.name}")

    run_build(warehouse, "monday", steps)
    assert all(
        warehouse.latest().table(name) == table
        for name, table in committed_tables.items()
    )
    run_by_table = {
        row.table_name: row.built_in_run for row in build_summary(warehouse).collect()
    }
    assert run_by_table == {
        name: 1 if name in committed_tables else 2 for name in steps
    }
    assert read_stored_reports(warehouse) == [
        to_multiset(USER_ROWS),
        to_multiset(REORDER_ROWS),
    ]


def test_step_retries_on_failure_and_reruns_only_for_new_build_id(warehouse):
    calls = []

    def fail_once(txn):
        calls.append(txn.number)
        if len(calls) == 1:
            fail()

    for build_id, expected_calls in [("monday", 2), ("monday", 2), ("tuesday", 3)]:
        run_build(warehouse, build_id, {"table": fail_once}, retry_delay=0)
        assert len(calls) == expected_calls
