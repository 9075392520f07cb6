"""Incrementally refresh both stored reports from new and corrected orders and lines.

Every report metric is additive over orders, so it is enough to take the orders referenced by the
messages, subtract their old contribution and add their new one. No other order is joined or
aggregated again, even for the same user or product.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.errors import StaleReportsError
from basketry.operators.baskets import purchases
from basketry.operators.sieve import BloomFilter
from basketry.operators.tables import sum_deltas, get_distinct_partitions, union_all
from basketry.operators.versions import upsert
from basketry.plans.merge import apply_delivery, fold_corrections
from basketry.plans.reports import (
    PRODUCT_LINES,
    REORDER_REPORT,
    USER_REPORT,
    product_line_totals,
    build_partitioned_report_rows,
    build_reorder_report_rows,
    star_fingerprint,
    build_user_report_rows,
    create_warehouse_with_reports,
)
from basketry.schemas import FACT_LINE, FACT_ORDER, FACTS, LINE_FEED, ORDER_FEED, Fact
from basketry.session import run_in_parallel
from basketry.sources.feeds import read_feed
from basketry.sources.scratch import materialize
from basketry.sources.store import Draft
from basketry.sources.warehouse import Warehouse, read_fact, read_stored_star

REPORTS = (USER_REPORT, REORDER_REPORT)
LINE_MEASURES = ["line_count", "reordered_sum"]


class AffectedRows(NamedTuple):
    """Fact rows for the orders referenced by the messages, before and after the upsert."""

    before: DataFrame
    after: DataFrame


def refresh_reports(
    warehouse: Warehouse, order_messages_df: DataFrame, line_messages_df: DataFrame
) -> None:
    """Apply messages to both facts and both reports in one release.

    The refresh is idempotent and produces the same reports as a full rebuild.
    """
    with warehouse.change() as draft:
        if any(
            draft.notes.get(report) != star_fingerprint(draft) for report in REPORTS
        ):
            raise StaleReportsError(
                f"rebuild the reports of {warehouse.name} before refreshing"
            )
        referenced_ids_df = order_messages_df.select("order_id").union(
            line_messages_df.select("order_id")
        )
        order_ids = materialize(referenced_ids_df.dropna().distinct(), "named_orders")
        orders, lines = run_in_parallel(
            draft.spark,
            [
                partial(
                    _apply_fact_messages,
                    draft,
                    FACT_ORDER,
                    order_messages_df,
                    order_ids,
                ),
                partial(
                    _apply_fact_messages, draft, FACT_LINE, line_messages_df, order_ids
                ),
            ],
        )
        order_changes, line_changes = run_in_parallel(
            draft.spark,
            [
                partial(_compute_order_deltas, draft, orders, lines),
                partial(_compute_line_deltas, lines),
            ],
        )
        run_in_parallel(
            draft.spark,
            [
                partial(_update_user_report, draft, order_changes),
                partial(_update_reorder_report, draft, order_changes, line_changes),
            ],
        )
        draft.notes.update(dict.fromkeys(REPORTS, star_fingerprint(draft)))


def compact_facts(warehouse: Warehouse) -> None:
    """Compact pending corrections into both facts without invalidating up-to-date reports."""
    with warehouse.change() as draft:
        fresh_reports = [
            name for name in REPORTS if draft.notes.get(name) == star_fingerprint(draft)
        ]
        run_in_parallel(
            draft.spark, [partial(fold_corrections, draft, f) for f in FACTS.values()]
        )
        draft.notes.update(dict.fromkeys(fresh_reports, star_fingerprint(draft)))


def _apply_fact_messages(
    draft: Draft, fact: Fact, messages: DataFrame, order_ids: DataFrame
) -> AffectedRows:
    """Apply messages to a fact and return its rows for ``order_ids`` before and after."""
    cells = None
    if fact.range_id == "order_id":
        cells = get_distinct_partitions(order_ids, fact.ranges.cell("order_id"))
    candidates_df = BloomFilter.of(order_ids, "order_id").passing(
        read_fact(draft, fact, cells)
    )
    affected_df = candidates_df.join(order_ids, "order_id", "left_semi")
    before_df, corrections_df = run_in_parallel(
        draft.spark,
        [
            lambda: materialize(affected_df, "before"),
            lambda: apply_delivery(draft, fact, messages),
        ],
    )
    after_df = upsert(
        before_df, corrections_df.join(order_ids, "order_id", "left_semi"), fact.key
    )
    return AffectedRows(before_df, materialize(after_df, "after"))


def _compute_order_deltas(
    draft: Draft, orders: AffectedRows, lines: AffectedRows
) -> DataFrame:
    """Return user report rows in which ``num_order`` is a signed delta."""
    additions_df = purchases(orders.after, lines.after).withColumn(
        "num_order", F.lit(1)
    )
    retractions_df = purchases(orders.before, lines.before).withColumn(
        "num_order", F.lit(-1)
    )
    deltas_df = sum_deltas(
        [additions_df, retractions_df], ["product_id", "user_id"], ["num_order"]
    )
    return materialize(
        build_user_report_rows(deltas_df, read_stored_star(draft)), "order_changes"
    )


def _compute_line_deltas(lines: AffectedRows) -> DataFrame:
    """Return the signed deltas to each product's line totals."""
    retractions_df = product_line_totals(lines.before).withColumns(
        {c: -F.col(c) for c in LINE_MEASURES}
    )
    deltas_df = sum_deltas(
        [product_line_totals(lines.after), retractions_df],
        ["product_id"],
        LINE_MEASURES,
    )
    return materialize(deltas_df, "line_changes")


def _update_user_report(draft: Draft, order_changes: DataFrame) -> None:
    """Add the deltas to the counts in the affected partitions, leaving other counts unchanged.

    Only ids and counts are shuffled. This is safe because a product with several names has the same
    counts under each, and the catalog has not changed since the report was built.
    """
    partitions = get_distinct_partitions(
        order_changes, FACT_ORDER.ranges.column("user_id")
    )
    key_cols = ["user_id", "product_id"]
    existing_df = draft.read(USER_REPORT, partitions).selectExpr(
        *key_cols, "num_order AS held"
    )
    counts_df = (
        union_all(
            [existing_df, order_changes.selectExpr(*key_cols, "num_order AS added")]
        )
        .repartitionByRange(*key_cols)
        .groupBy(key_cols)
        .agg(F.expr("coalesce(max(held), 0) + coalesce(max(added), 0) AS num_order"))
    )
    report_df = build_partitioned_report_rows(
        counts_df.filter("num_order != 0"), read_stored_star(draft)
    )
    draft.replace_partitions(
        USER_REPORT, report_df, FACT_ORDER.range_column, partitions
    )


def _update_reorder_report(
    draft: Draft, order_changes: DataFrame, line_changes: DataFrame
) -> None:
    line_totals_df = sum_deltas(
        [draft.read(PRODUCT_LINES), line_changes], ["product_id"], LINE_MEASURES
    )
    line_totals_df = draft.replace(PRODUCT_LINES, line_totals_df)

    product_ids_df = order_changes.select("product_id").union(
        line_changes.select("product_id")
    )
    existing_df = draft.read(REORDER_REPORT)
    affected_df = existing_df.join(product_ids_df, "product_id", "left_semi")
    counts_df = sum_deltas(
        [affected_df.withColumnRenamed("num_of_order", "num_order"), order_changes],
        ["product_id", "product_name"],
        ["num_order"],
    )
    unaffected_df = existing_df.join(product_ids_df, "product_id", "left_anti")
    draft.replace(
        REORDER_REPORT,
        build_reorder_report_rows(counts_df, line_totals_df).unionByName(unaffected_df),
    )


def refresh_reports_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot's reports, refresh them from its feeds and return the reorder report."""
    warehouse = create_warehouse_with_reports(spark, data_dir)
    orders_df = read_feed(spark, data_dir, ORDER_FEED)
    lines_df = read_feed(spark, data_dir, LINE_FEED)
    refresh_reports(warehouse, orders_df, lines_df)
    return warehouse.read(REORDER_REPORT)
