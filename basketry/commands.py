"""CLI command handlers that run jobs given folder paths and warehouse names."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from basketry.analytics import dashboard, orders, products, shoppers, sketches
from basketry.mining import affinity, cart_paths, histories
from basketry.models import (
    aisles,
    embeddings,
    missions,
    order_gaps,
    recommendations,
    reorders,
    segments,
)
from basketry.plans.catalog import update_product_history
from basketry.plans.elt import build_steps, build_summary, run_build
from basketry.plans.lookups import get_lines_for_orders, get_orders_for_users
from basketry.plans.merge import merge_deliveries
from basketry.plans.refresh import compact_facts, refresh_reports
from basketry.plans.reports import wide_lines
from basketry.plans.sample import copy_dimensions, write_sample
from basketry.quality import csv_files, facts, lake
from basketry.schemas import FACT_LINE, FACT_ORDER, LINE_FEED, ORDER_FEED, PRODUCT_FEED
from basketry.sources.feeds import read_messages
from basketry.sources.lake import Lake
from basketry.sources.landing import Landing
from basketry.sources.store import TableStore
from basketry.sources.warehouse import Warehouse
from basketry.streaming import live_lines, live_orders, trends
from basketry.streaming.runner import read_feed_stream


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


LAKE_CHECKS = _index_by_name(
    lake.column_profile, lake.repeated_keys, lake.orphan_keys, lake.value_rules
)
ANALYSES = _index_by_name(
    wide_lines,
    dashboard.headline_totals,
    dashboard.orders_by_hour,
    dashboard.orders_by_weekday,
    dashboard.orders_by_department,
    dashboard.department_reorder_rates,
    dashboard.top_products,
    dashboard.top_products_per_aisle,
    dashboard.category_drilldown,
    dashboard.department_time_cube,
    orders.cart_sequences,
    orders.basket_sizes,
    orders.gap_reorder_rates,
    orders.position_reorder_rates,
    orders.basket_overlaps,
    products.buyer_retention,
    products.repurchase_days,
    products.abc_classes,
    shoppers.first_and_last_orders,
    shoppers.engagement_profiles,
    shoppers.order_timelines,
    shoppers.retention_curve,
    shoppers.product_histories,
    shoppers.favourite_products,
    sketches.size_quantiles,
    facts.range_stats,
    facts.report_coverage,
    facts.broken_order_sequences,
    facts.broken_carts,
    facts.wrong_reorder_flags,
    facts.split_aisles,
    affinity.pair_rules,
    affinity.closest_partners,
    affinity.common_pairs,
    affinity.common_itemsets,
    affinity.bundles,
    cart_paths.aisle_transitions,
    cart_paths.product_centrality,
    histories.substitutes,
    histories.purchase_sequences,
    histories.lookalike_users,
)
MODELS = {
    "reorder_predictions": reorders.forecast_reorders,
    "gap_predictions": order_gaps.forecast_gaps,
    "aisle_suggestions": aisles.suggest_aisles,
    "recommendations": recommendations.recommend,
    "user_segments": segments.segment,
    "basket_missions": missions.find_missions,
    "product_embeddings": embeddings.embed_products,
    "related_products": embeddings.relate_products,
}


def build(
    spark: SparkSession,
    lake_folder: str,
    warehouse_name: str,
    build_id: str,
    strict: bool,
) -> DataFrame:
    """Build the star schema and reports table by table, resuming an interrupted build."""
    warehouse = Warehouse(spark, warehouse_name)
    run_build(warehouse, build_id, build_steps(Lake(spark, lake_folder), strict))
    return build_summary(warehouse)


def upsert_orders(
    spark: SparkSession, warehouse_name: str, order_messages: str
) -> None:
    """Upsert a batch of new and updated orders into the order fact table."""
    batch = read_messages(spark, order_messages, ORDER_FEED)
    merge_deliveries(Warehouse(spark, warehouse_name), FACT_ORDER, [batch])


def upsert_lines(spark: SparkSession, warehouse_name: str, line_messages: str) -> None:
    """Upsert a batch of new and updated lines into the line fact table."""
    batch = read_messages(spark, line_messages, LINE_FEED)
    merge_deliveries(Warehouse(spark, warehouse_name), FACT_LINE, [batch])


def refresh(
    spark: SparkSession, warehouse_name: str, order_messages: str, line_messages: str
) -> None:
    """Apply order and line messages to both fact tables and both reports."""
    refresh_reports(
        Warehouse(spark, warehouse_name),
        read_messages(spark, order_messages, ORDER_FEED),
        read_messages(spark, line_messages, LINE_FEED),
    )


def version_products(
    spark: SparkSession, warehouse_name: str, product_messages: str
) -> None:
    """Apply product messages to the version history of product names and categories."""
    warehouse = Warehouse(spark, warehouse_name)
    messages = read_messages(spark, product_messages, PRODUCT_FEED)
    update_product_history(warehouse, warehouse.star().products, messages)


def user_orders(
    spark: SparkSession, warehouse_name: str, ids: Sequence[int]
) -> DataFrame:
    """Show the orders of the given users, in sequence."""
    return get_orders_for_users(Warehouse(spark, warehouse_name), ids).orderBy(
        "user_id", "position"
    )


def order_lines(
    spark: SparkSession, warehouse_name: str, ids: Sequence[int]
) -> DataFrame:
    """Show the lines of the given orders, in add-to-cart order."""
    return get_lines_for_orders(Warehouse(spark, warehouse_name), ids).orderBy(
        "order_id", "position"
    )


def analyze(spark: SparkSession, warehouse_name: str, analyses: Sequence[str]) -> None:
    """Run the given analyses and write each to a table of the same name, in a single commit."""
    warehouse = Warehouse(spark, warehouse_name)
    star = warehouse.star()
    with warehouse.change() as transaction:
        for name in analyses:
            transaction.replace(name, ANALYSES[name](star))


def learn(spark: SparkSession, warehouse_name: str, model: str) -> None:
    """Train a model on the star schema and write its output to a table named after the model."""
    warehouse = Warehouse(spark, warehouse_name)
    output = MODELS[model](warehouse, warehouse.star())
    with warehouse.change() as transaction:
        transaction.replace(model, output)


def sample(
    spark: SparkSession, warehouse_name: str, target_name: str, share: float, seed: int
) -> None:
    """Copy a sample of users, with their full order histories, into another warehouse."""
    star = Warehouse(spark, warehouse_name).star()
    target = Warehouse(spark, target_name)
    copy_dimensions(star, target)
    write_sample(star, target, share, seed)


def check_lake(spark: SparkSession, lake_folder: str, check: str) -> DataFrame:
    """Run a data quality check on the lake and show the results."""
    return LAKE_CHECKS[check](Lake(spark, lake_folder))


def list_bad_lines(
    spark: SparkSession, landing_folder: str, quarantine_folder: str
) -> DataFrame:
    """Quarantine and show the CSV lines that would cause ingestion to reject a file."""
    lines = Landing(spark, landing_folder).of_entities().numbered_lines()
    return csv_files.quarantine_bad_lines(lines, quarantine_folder)


def infer_types(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Show the column types inferred from each CSV file's values."""
    return csv_files.infer_column_types(Landing(spark, landing_folder).numbered_lines())


def watch_lines(
    spark: SparkSession, store_folder: str, line_messages: str
) -> DataStreamWriter:
    """Deduplicate and store incoming line messages."""
    line_stream = read_feed_stream(spark, line_messages, LINE_FEED)
    return live_lines.store_line_messages(TableStore(spark, store_folder), line_stream)


def watch_percentages(
    spark: SparkSession, store_folder: str, line_messages: str
) -> DataStreamWriter:
    """Update each product's reorder percentage from the line stream."""
    line_stream = read_feed_stream(spark, line_messages, LINE_FEED)
    return live_lines.track_reorder_percentages(
        TableStore(spark, store_folder), line_stream
    )


def watch_hours(
    spark: SparkSession, store_folder: str, order_messages: str
) -> DataStreamWriter:
    """Update hourly order and user counts from the order stream."""
    order_stream = read_feed_stream(spark, order_messages, ORDER_FEED)
    return trends.track_hourly_orders(TableStore(spark, store_folder), order_stream)


def watch_users(
    spark: SparkSession, store_folder: str, order_messages: str
) -> DataStreamWriter:
    """Update each user's latest order from the order stream."""
    order_stream = read_feed_stream(spark, order_messages, ORDER_FEED)
    return live_orders.track_latest_orders(
        TableStore(spark, store_folder), order_stream
    )


def watch_matches(
    spark: SparkSession, store_folder: str, line_messages: str, order_messages: str
) -> DataStreamWriter:
    """Join incoming lines to their orders and track unmatched lines."""
    return live_orders.match_lines_to_orders(
        TableStore(spark, store_folder),
        read_feed_stream(spark, line_messages, LINE_FEED),
        read_feed_stream(spark, order_messages, ORDER_FEED),
    )


def watch_demand(
    spark: SparkSession, store_folder: str, line_messages: str, warehouse_name: str
) -> DataStreamWriter:
    """Update each department's order count over a one-day sliding window."""
    return trends.track_department_demand(
        TableStore(spark, store_folder),
        read_feed_stream(spark, line_messages, LINE_FEED),
        Warehouse(spark, warehouse_name).star().products,
    )


def fold(spark: SparkSession, warehouse_name: str) -> None:
    """Compact pending updates from merges and refreshes into the fact tables' data files."""
    compact_facts(Warehouse(spark, warehouse_name))


def register_views(spark: SparkSession, warehouse_name: str) -> None:
    """Register SQL views over the warehouse's latest tables, for example in a new metastore."""
    Warehouse(spark, warehouse_name).register_views()


def compact(spark: SparkSession, store_folder: str) -> None:
    """Compact the small files appended by a streaming job. Run only while that job is stopped."""
    with TableStore(spark, store_folder).change() as transaction:
        for name in list(transaction.tables):
            transaction.compact(name)


def list_unused(spark: SparkSession, store_folder: str) -> None:
    """Print the folders that no current table references, so a retention policy can expire them."""
    for folder in TableStore(spark, store_folder).unused_folders():
        print(folder)
