"""Tests for jobs that process part of a table: merges, lookups, refreshes and product history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.errors import StaleReportsError
from basketry.plans.catalog import PRODUCT_HISTORY, update_product_history
from basketry.plans.load import load_fact, create_warehouse_with_fact
from basketry.plans.lookups import (
    get_lines_for_orders,
    get_orders_for_users,
    read_rows_by_ids,
)
from basketry.plans.merge import apply_delivery, merge_deliveries, with_provenance
from basketry.plans.refresh import REPORTS, compact_facts, refresh_reports
from basketry.plans.reports import rebuild_reports, create_warehouse_with_reports
from basketry.schemas import FACT_LINE, FACT_ORDER, LINE_FEED, ORDER_FEED, PRODUCT_FEED
from basketry.sources.feeds import read_feed
from basketry.sources.lake import Lake, read_lake_star
from basketry.sources.scratch import create_local_dataframe
from basketry.sqltext import load_sql
from tests.comparing import assert_matches_sql, to_multiset
from tests.snapshots import make_message, order, write_snapshot

ORDERS = [
    order(1, 5),
    order(1, 5),
    order(9, 5, 2),
    order(2, 100_005),
    order(3, 200_005),
]
ORDERS += [order(4, -1), order(5, 2**40)]
LINES = [(1, 30, 2, 0), (1, 20, 2, 1), (1, 20, 2, 1), (1, 10, 7, 0), (2**40, 10, 1, 0)]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    folder = tmp_path_factory.mktemp("ranges")
    return write_snapshot(folder, basket_orders=ORDERS, order_products_prior=LINES)


@pytest.fixture
def stored_orders(spark, shop):
    return create_warehouse_with_fact(spark, shop, FACT_ORDER)


@pytest.fixture
def delivery(spark):
    return lambda *messages: create_local_dataframe(
        spark, messages, ORDER_FEED.schema.toNullable()
    )


def test_merge_rewrites_only_affected_partitions(stored_orders, delivery):
    before = stored_orders.latest().table(FACT_ORDER.name)
    moved = make_message(1, 0, order(1, 100_006))
    incomplete = make_message(2, 0, order(3, None))
    for _ in range(2):
        merge_deliveries(stored_orders, FACT_ORDER, [delivery(moved, incomplete)])
    after = stored_orders.latest().table(FACT_ORDER.name)
    assert set(before.folders) & set(after.folders) == set(before.folders_of([2, None]))
    assert to_multiset(stored_orders.star().orders) == to_multiset(
        [order(1, 100_006), *ORDERS[2:]]
    )
    assert to_multiset(stored_orders.read(FACT_ORDER.feed_quarantine)) == to_multiset(
        [incomplete]
    )


def test_correction_and_lookup_touch_one_subfolder_of_overflow_partition(
    spark, tmp_path
):
    lines = [(40_000_000 + n * 1_000_000, 7, 1, 0) for n in range(200)]
    snapshot = write_snapshot(tmp_path, order_products_prior=lines)
    warehouse = create_warehouse_with_fact(spark, snapshot, FACT_LINE)
    corrected = (lines[0][0], 8, 1, 1)

    def get_folders():
        return set(warehouse.latest().table(FACT_LINE.name).folders)

    before = get_folders()
    updates = create_local_dataframe(
        spark, [make_message(1, 0, corrected)], LINE_FEED.schema
    )
    merge_deliveries(warehouse, FACT_LINE, [updates])
    assert len(before) == 20 and get_folders() == before
    compact_facts(warehouse)
    assert len(before - get_folders()) == 1
    actual = read_rows_by_ids(warehouse, FACT_LINE, [corrected[0]])
    assert (
        to_multiset(actual) == to_multiset([corrected])
        and len(actual.inputFiles()) == 1
    )
    view_rows = to_multiset(spark.table(f"{warehouse.name}.{FACT_LINE.name}"))
    assert view_rows == to_multiset([(*line, None) for line in [corrected, *lines[1:]]])


def test_all_readers_see_uncompacted_corrections_until_full_reload(
    spark, stored_orders, delivery, shop
):
    view = f"{stored_orders.name}.{FACT_ORDER.name}"
    for feed_id, user_id in enumerate([7, 300_000]):
        with stored_orders.change() as draft:
            apply_delivery(
                draft, FACT_ORDER, delivery(make_message(feed_id, 0, order(1, user_id)))
            )
        expected = to_multiset([order(1, user_id), *ORDERS[2:]])
        assert to_multiset(spark.table(view).drop("user_range")) == expected
        assert to_multiset(stored_orders.star().orders) == expected
        actual = read_rows_by_ids(stored_orders, FACT_ORDER, [5, user_id])
        assert to_multiset(actual) == to_multiset([order(1, user_id), order(9, 5, 2)])
    with stored_orders.change() as draft:
        load_fact(draft, Lake(spark, shop), FACT_ORDER)
    assert to_multiset(spark.table(view).drop("user_range")) == to_multiset(ORDERS)


def test_merge_handles_out_of_order_and_duplicate_deliveries(spark, messy_shop):
    warehouse = create_warehouse_with_fact(spark, messy_shop, FACT_LINE)
    messages = read_feed(spark, messy_shop, LINE_FEED)
    is_newer = (F.day("sent_at") > 2) | (F.col("feed_id") > 150)
    merge_deliveries(warehouse, FACT_LINE, [messages.filter(is_newer)], fold=True)
    merge_deliveries(
        warehouse, FACT_LINE, [messages.filter(~is_newer), messages], fold=True
    )
    merged = with_provenance(warehouse.latest(), FACT_LINE)
    merged = merged.select(*FACT_LINE.schema.names, "sent_at")
    assert_matches_sql(merged, load_sql("plans/merged_lines"), messy_shop)


def test_lookup_prunes_partitions_by_id(stored_orders):
    user_ids = [5, 5, 2**40, 777, 900_000]
    files = read_rows_by_ids(stored_orders, FACT_ORDER, user_ids).inputFiles()
    partitions = {file.split("/")[-3].removeprefix("user_range=") for file in files}
    assert partitions == {"0", "__HIVE_DEFAULT_PARTITION__"}
    actual = get_orders_for_users(stored_orders, user_ids).select(
        "order_id", "position"
    )
    assert to_multiset(actual) == to_multiset([(1, 1), (1, 1), (9, 2), (5, 1)])
    assert get_orders_for_users(stored_orders, []).isEmpty()


def test_cart_positions_are_densely_ranked(spark, shop):
    actual = get_lines_for_orders(
        create_warehouse_with_fact(spark, shop, FACT_LINE), [1]
    )
    assert to_multiset(actual.select("product_id", "position")) == to_multiset(
        [(20, 1), (20, 1), (30, 2), (10, 3)]
    )


def test_incremental_refresh_matches_full_rebuild(spark, messy_shop):
    warehouse = create_warehouse_with_reports(spark, messy_shop)
    feeds = [read_feed(spark, messy_shop, feed) for feed in (ORDER_FEED, LINE_FEED)]

    def read_reports():
        return [to_multiset(warehouse.read(name)) for name in REPORTS]

    initial = read_reports()
    refresh_reports(warehouse, *(feed.filter("feed_id > 50") for feed in feeds))
    compact_facts(warehouse)
    refresh_reports(warehouse, *feeds)
    refreshed = read_reports()
    assert {(row[0], row[6]) for row in initial[0]} - {
        (row[0], row[6]) for row in refreshed[0]
    }
    refresh_reports(warehouse, *feeds)
    assert read_reports() == refreshed
    rebuild_reports(spark, warehouse.name)
    assert read_reports() == refreshed

    with warehouse.change() as draft:
        draft.replace("dim_aisle", draft.read("dim_aisle").limit(1))
    with pytest.raises(StaleReportsError):
        refresh_reports(warehouse, *feeds)


def test_product_history_handles_late_and_duplicate_messages(
    spark, warehouse, messy_shop
):
    products = read_lake_star(spark, messy_shop).products
    messages = read_feed(spark, messy_shop, PRODUCT_FEED)
    for condition in ("feed_id >= 70", "feed_id < 70", "product_id < 9"):
        update_product_history(warehouse, products, messages.filter(condition))
    history = warehouse.read(PRODUCT_HISTORY)
    assert_matches_sql(history, load_sql("plans/product_versions"), messy_shop)
