"""Third job: build the two report tables and the denormalized table for ad hoc queries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import line_totals, to_percentage, reorder_rate, total
from basketry.operators.baskets import build_baskets, explode_products, with_users
from basketry.operators.skew import apply_by_group_size, find_skewed_keys, salted_join
from basketry.operators.tables import union_all
from basketry.plans.load import load_star
from basketry.schemas import DIMENSIONS, FACT_ORDER, FACTS, LINE_SCHEMA, ORDER_SCHEMA
from basketry.session import run_in_parallel
from basketry.sources.lake import read_lake_star
from basketry.sources.store import Draft, Release
from basketry.sources.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    read_stored_star,
)
from basketry.star import StarSchema

USER_REPORT = "rpt_order_product"
REORDER_REPORT = "rpt_reordered_percentage"
PRODUCT_LINES = "product_line_totals"
WIDE_LINES = "order_lines_wide"

CATALOG_COLUMNS = ["product_name", "aisle", "aisle_id", "department", "department_id"]
USER_REPORT_KEY = ["product_id", *CATALOG_COLUMNS, "user_id"]
USER_REPORT_COLUMNS = [*USER_REPORT_KEY, "num_order"]
# When writing the user report, broadcast the catalog if it is at most this many bytes as JSON.
CARRIED_CATALOG_BYTES = 32 * 2**20


def denormalize_products(star: StarSchema) -> DataFrame:
    """Join products to their aisles and departments and deduplicate the result.

    Aisle and department are independent foreign keys; a product is dropped if either has no match.
    """
    with_aisles_df = star.products.join(star.aisles, "aisle_id")
    return with_aisles_df.join(star.departments, "department_id").distinct()


def with_catalog(rows: DataFrame, star: StarSchema) -> DataFrame:
    """Add the catalog columns to ``rows`` with a single join to :func:`denormalize_products`."""
    return rows.join(denormalize_products(star), "product_id")


def user_report(star: StarSchema) -> DataFrame:
    """Count the distinct orders in which each user bought each product."""
    return build_user_report_rows(
        _count_orders_per_product_and_user(_build_user_baskets(star)), star
    )


def build_user_report_rows(counts_df: DataFrame, star: StarSchema) -> DataFrame:
    """Build report rows by joining the catalog to pre-aggregated counts per product and user."""
    return with_catalog(counts_df, star).select(USER_REPORT_COLUMNS)


def reorder_report(star: StarSchema) -> DataFrame:
    """Compute each product's reorder percentage and order count.

    This is equivalent to summing :func:`user_report`, which counts an order once for each of its
    users, but avoids the large intermediate product-by-user table. The two facts are unioned and
    aggregated by order rather than joined, which avoids join skew on either side.
    """
    order_users_df = star.orders.select("order_id", "user_id").distinct()
    baskets_df = build_baskets(
        union_all([star.lines, order_users_df]), F.count("user_id").alias("users")
    )
    items_df = baskets_df.filter("users > 0").select("users", explode_products())
    counts_df = items_df.groupBy("product_id").agg(F.sum("users").alias("num_order"))
    return build_reorder_report_rows(
        with_catalog(counts_df, star), product_line_totals(star.lines)
    )


def build_reorder_report_rows(
    order_counts_df: DataFrame, line_totals_df: DataFrame
) -> DataFrame:
    """Sum ``num_order`` per product and name, and add the reorder percentage.

    The two metrics intentionally use different lines: the percentage covers all of a product's
    lines, while the order count covers only those with a matching order.
    """
    product_counts_df = order_counts_df.groupBy("product_id", "product_name").agg(
        F.sum("num_order").alias("num_of_order")
    )
    return product_counts_df.join(line_totals_df, "product_id").select(
        "product_id",
        to_percentage(reorder_rate()).alias("reordered_percentage"),
        "product_name",
        "num_of_order",
    )


def product_line_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``reordered_sum`` per product."""
    return lines_df.groupBy("product_id").agg(*line_totals())


def wide_lines(star: StarSchema) -> DataFrame:
    """Join each line to every distinct version of its order, product, aisle and department."""
    skewed_keys = find_skewed_keys(star.lines, "order_id")
    with_orders_df = salted_join(
        star.lines, star.orders.distinct(), "order_id", skewed_keys
    )
    catalog_cols = ["product_name", "aisle_id", "aisle", "department_id", "department"]
    return with_catalog(with_orders_df, star).select(
        *LINE_SCHEMA.names, *ORDER_SCHEMA.names[1:], *catalog_cols
    )


def rebuild_reports(spark: SparkSession, warehouse_name: str) -> None:
    """Rebuild both reports from the stored star schema and publish them in a single release."""
    with Warehouse(spark, warehouse_name).change() as draft:
        store_user_report(draft)
        store_reorder_report(draft)


def store_user_report(draft: Draft) -> None:
    """Write the user report, partitioned by user range, and the reorder report's line totals."""
    star = read_stored_star(draft)
    # A single shuffle of whole baskets serves both the aggregation and the range partitioning.
    counts_df = apply_by_group_size(
        _build_user_baskets(star),
        "user_id",
        lambda non_skewed_df: _count_orders_per_product_and_user(
            non_skewed_df.repartitionByRange("user_id")
        ),
        _count_orders_per_product_and_user,
        sized_like=star.orders,
    )
    report_df = build_partitioned_report_rows(counts_df, star)
    run_in_parallel(
        draft.spark,
        [
            lambda: draft.replace(USER_REPORT, report_df, FACT_ORDER.range_column),
            lambda: draft.replace(PRODUCT_LINES, product_line_totals(star.lines)),
        ],
    )
    draft.notes[USER_REPORT] = star_fingerprint(draft)


def store_reorder_report(draft: Draft) -> None:
    """Build the reorder report from the stored user report and write it."""
    report_df = build_reorder_report_rows(
        draft.read(USER_REPORT), draft.read(PRODUCT_LINES)
    )
    draft.replace(REORDER_REPORT, report_df)
    draft.notes[REORDER_REPORT] = draft.notes[USER_REPORT]


def store_wide_lines(warehouse: Warehouse, star: StarSchema) -> None:
    """Overwrite the denormalized order lines table."""
    with warehouse.change() as draft:
        draft.replace(WIDE_LINES, wide_lines(star))


def build_partitioned_report_rows(counts_df: DataFrame, star: StarSchema) -> DataFrame:
    """Build the same rows as :func:`build_user_report_rows`, partitioned like the order fact.

    ``counts_df`` should be range-partitioned by user. The catalog is broadcast to avoid shuffling
    the counts again, unless it exceeds the broadcast threshold.
    """
    catalog_df = denormalize_products(star)
    partition_col = FACT_ORDER.range_column
    with_range_df = counts_df.withColumn(
        partition_col, FACT_ORDER.ranges.column("user_id")
    )
    catalog_bytes = catalog_df.agg(
        total(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    if catalog_bytes <= CARRIED_CATALOG_BYTES:
        enriched_df = with_range_df.join(F.broadcast(catalog_df), "product_id")
    else:
        enriched_df = with_range_df.join(catalog_df, "product_id").hint(
            "rebalance", partition_col
        )
    return enriched_df.select(*USER_REPORT_COLUMNS, partition_col).sortWithinPartitions(
        partition_col, "product_id"
    )


def star_fingerprint(release: Release) -> str:
    """Return a hash that changes whenever a table of the star schema is written.

    Each report records the fingerprint it was built from in ``notes``, keyed by report name.
    """
    table_names = [*DIMENSIONS, *FACTS, *(fact.corrections for fact in FACTS.values())]
    folders = [release.table(name).folders for name in table_names if name in release]
    return hashlib.sha256(repr(folders).encode()).hexdigest()


def report_summary(release: Release) -> DataFrame:
    """Count each report's rows, products and orders; the last two must match across reports."""
    return union_all(
        release.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("products"),
            total(count_col).alias("order_total"),
        )
        for name, count_col in (
            (USER_REPORT, "num_order"),
            (REORDER_REPORT, "num_of_order"),
        )
    )


def _build_user_baskets(star: StarSchema) -> DataFrame:
    orders_df, lines_df = star.orders, star.lines
    return with_users(build_baskets(lines_df), orders_df).select("user_id", "products")


def _count_orders_per_product_and_user(user_baskets: DataFrame) -> DataFrame:
    purchases_df = user_baskets.select("user_id", explode_products())
    return purchases_df.groupBy("product_id", "user_id").agg(
        F.count("*").alias("num_order")
    )


def rpt_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user report from a lake: order counts per user and product."""
    return user_report(read_lake_star(spark, data_dir))


def rpt_reordered_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reorder report from a lake: reorder percentage and order count per product."""
    return reorder_report(read_lake_star(spark, data_dir))


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lake into a scratch warehouse, build both reports there and summarize them."""
    return report_summary(create_warehouse_with_reports(spark, data_dir).latest())


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize a lake's star schema into one stored table for ad hoc queries without joins."""
    warehouse = create_scratch_warehouse(spark)
    store_wide_lines(warehouse, read_lake_star(spark, data_dir))
    return warehouse.read(WIDE_LINES)


def create_warehouse_with_reports(spark: SparkSession, lake_folder: str) -> Warehouse:
    """Create a scratch warehouse with a lake's star schema and both reports."""
    warehouse = create_scratch_warehouse(spark)
    load_star(spark, lake_folder, warehouse.name)
    rebuild_reports(spark, warehouse.name)
    return warehouse
