"""Data quality checks on the star schema for errors that pass the load but distort reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import reorder_rate, share_of_total, total
from basketry.operators.baskets import with_users
from basketry.operators.scans import Scan, block_scan, window_scan
from basketry.operators.skew import apply_by_group_size, apply_with_single_shuffle
from basketry.plans.reports import product_line_totals, denormalize_products
from basketry.schemas import FACT_LINE, FACT_ORDER, Fact
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.star import StarSchema


def range_stats(star: StarSchema) -> DataFrame:
    """Return each fact table's row distribution by id range; out-of-range ids get a null range."""
    return _summarize_ranges(FACT_ORDER, star.orders).unionByName(
        _summarize_ranges(FACT_LINE, star.lines)
    )


def report_coverage(star: StarSchema) -> DataFrame:
    """Count the lines included in the reorder rate but not the order count, by product and reason.

    Orphan lines are rare, so they are looked up by order id and subtracted. The lines table is
    shuffled only if the list of orphan ids is too large to broadcast.
    """
    order_ids = (
        star.orders.select("order_id").distinct().withColumn("known", F.lit(True))
    )
    orphan_ids = (
        star.lines.select("order_id").distinct().join(order_ids, "order_id", "left")
    )
    orphan_ids = materialize(
        orphan_ids.filter("known IS NULL").select("order_id"), "unknown_orders"
    )
    orphan_totals = product_line_totals(
        star.lines.join(orphan_ids, "order_id", "left_semi")
    )
    catalog_ids = star.products.select("product_id").distinct()
    categorized_ids = denormalize_products(star).select("product_id").distinct()
    products = (
        product_line_totals(star.lines)
        .join(
            orphan_totals.toDF("product_id", "no_order", "lost_repeats"),
            "product_id",
            "left",
        )
        .join(catalog_ids.withColumn("listed", F.lit(True)), "product_id", "left")
        .join(categorized_ids.withColumn("shelved", F.lit(True)), "product_id", "left")
        .fillna({"no_order": 0, "lost_repeats": 0, "listed": False, "shelved": False})
    )
    matched_count = F.col("line_count") - F.col("no_order")
    reported_count = F.when(F.col("shelved"), matched_count).otherwise(0)
    reported_reorders = F.col("reordered_sum") - F.col("lost_repeats")
    return products.select(
        "product_id",
        "line_count",
        "no_order",
        F.when(~F.col("listed"), matched_count).otherwise(0).alias("no_product"),
        F.when(F.col("listed") & ~F.col("shelved"), matched_count)
        .otherwise(0)
        .alias("no_shelf"),
        reported_count.alias("reported"),
        reorder_rate().alias("rate_all"),
        F.try_divide(reported_reorders, reported_count).alias("rate_reported"),
    )


def broken_order_sequences(star: StarSchema) -> DataFrame:
    """Find users with missing or duplicate order numbers or inconsistent days_since_prior_order."""
    number = F.col("order_number")
    gap = F.col("days_since_prior_order")
    gap_errors = (
        star.orders.filter(
            ((number == 1) & gap.isNotNull()) | ((number > 1) & gap.isNull())
        )
        .groupBy("user_id")
        .agg(F.count_distinct("order_id").alias("wrong_gaps"))
    )
    sequence_errors = _find_sequence_errors(
        "user_id", "order_number", "order_id", star.orders
    ).selectExpr(
        "user_id",
        "last AS last_number",
        "missing AS missing_numbers",
        "clashes AS clashing_numbers",
    )
    errors = sequence_errors.join(gap_errors, "user_id", "left").fillna(
        {"wrong_gaps": 0}
    )
    return errors.filter(
        "missing_numbers > 0 OR clashing_numbers > 0 OR wrong_gaps > 0"
    )


def broken_carts(star: StarSchema) -> DataFrame:
    """Find orders whose cart positions are not consecutive from 1 with one product per position."""
    find_cart_errors = partial(
        _find_sequence_errors, "order_id", "add_to_cart_order", "product_id"
    )
    errors = apply_with_single_shuffle(star.lines, "order_id", find_cart_errors)
    return errors.filter("missing > 0 OR clashes > 0 OR invalid > 0").toDF(
        "order_id",
        "last_position",
        "missing_positions",
        "clashing_positions",
        "invalid_positions",
    )


def wrong_reorder_flags(star: StarSchema) -> DataFrame:
    """Find purchases whose reordered flag is inconsistent with the user's purchase history."""
    product_flags = F.collect_set(F.struct("product_id", "reordered")).alias("flagged")
    baskets = star.lines.groupBy("order_id").agg(product_flags)
    order_columns = ["user_id", "order_id", "order_number"]
    first_purchase_scan = Scan(
        ["user_id", "product_id"],
        ["order_number", "order_id", "reordered"],
        lowest={"first_number": F.col("order_number")},
    )
    user_baskets = with_users(baskets, star.orders, by=["order_number"])
    exploded_columns = [*order_columns, F.inline("flagged")]

    def scan_regular_users(df: DataFrame) -> DataFrame:
        return window_scan(
            df.repartition("user_id").select(exploded_columns), first_purchase_scan
        )

    def scan_skewed_users(df: DataFrame) -> DataFrame:
        return block_scan(df.select(exploded_columns), first_purchase_scan)

    expected = (F.col("order_number") > F.col("first_number")).cast("bigint")
    return (
        apply_by_group_size(
            user_baskets,
            "user_id",
            scan_regular_users,
            scan_skewed_users,
            sized_like=star.orders,
        )
        .filter(F.col("reordered") != expected)
        .select(*order_columns, "product_id", "reordered", expected.alias("expected"))
    )


def split_aisles(star: StarSchema) -> DataFrame:
    """Find aisles that span multiple departments, with product and line counts per department."""
    product_categories = (
        star.products.select("product_id", "aisle_id", "department_id")
        .dropna()
        .distinct()
    )
    category_totals = (
        product_categories.join(product_line_totals(star.lines), "product_id", "left")
        .groupBy("aisle_id", "department_id")
        .agg(F.count("*").alias("products"), total("line_count").alias("line_count"))
    )
    main_department = F.min_by(
        "department_id", F.struct(-F.col("count"), "department_id")
    )
    multi_department_aisles = (
        product_categories.groupBy("aisle_id", "department_id")
        .count()
        .groupBy("aisle_id")
        .agg(
            F.count("*").alias("departments"), main_department.alias("main_department")
        )
        .filter(F.col("departments") > 1)
    )
    return category_totals.join(multi_department_aisles, "aisle_id").selectExpr(
        *category_totals.columns, "department_id = main_department AS is_main"
    )


def _summarize_ranges(fact: Fact, rows: DataFrame) -> DataFrame:
    id_counts = rows.groupBy(F.col(fact.range_id).alias("id")).count()
    ranges = id_counts.groupBy(fact.ranges.column("id").alias("id_range")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    row_share = share_of_total(ranges, "row_count").alias("row_share")
    return ranges.select(F.lit(fact.name).alias("table_name"), "*", row_share)


def _find_sequence_errors(
    group: str, number: str, holder: str, rows: DataFrame
) -> DataFrame:
    """Count missing, conflicting and invalid sequence numbers per group.

    A valid sequence is consecutive from 1, with one distinct ``holder`` value per number.
    """
    numbers = rows.groupBy(group, F.col(number).alias("number")).agg(
        (F.min(holder) != F.max(holder)).alias("clash")
    )
    is_valid = F.col("number") >= 1
    return numbers.groupBy(group).agg(
        F.max("number").alias("last"),
        (F.greatest(F.max("number"), F.lit(0)) - F.count_if(is_valid)).alias("missing"),
        F.count_if("clash").alias("clashes"),
        F.count_if(~is_valid).alias("invalid"),
    )


def fact_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly a lake's fact rows would be distributed across partitions."""
    return range_stats(read_lake_star(spark, data_dir))


def dq_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of a lake's lines are excluded from order counts, by product and reason."""
    return report_coverage(read_lake_star(spark, data_dir))


def dq_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users in a lake whose order history is inconsistent."""
    return broken_order_sequences(read_lake_star(spark, data_dir))


def dq_cart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders in a lake with missing, duplicate or invalid cart positions."""
    return broken_carts(read_lake_star(spark, data_dir))


def dq_reordered_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases in a lake whose reordered flag would distort the reorder report."""
    return wrong_reorder_flags(read_lake_star(spark, data_dir))


def dq_aisle_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aisles in a lake that span multiple departments, and the affected sales."""
    return split_aisles(read_lake_star(spark, data_dir))
