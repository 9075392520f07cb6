"""Order-level analyses: basket size, add-to-cart sequence and reorder rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import (
    line_totals,
    reorder_rate,
    summed_line_totals,
    valid_gap_days,
)
from basketry.operators.baskets import build_basket_sequences, build_baskets
from basketry.operators.skew import apply_by_group_size
from basketry.operators.tables import size_histogram
from basketry.schemas import MAX_ORDER_GAP_DAYS
from basketry.sources.lake import read_lake_star
from basketry.star import StarSchema


def cart_sequences(star: StarSchema) -> DataFrame:
    """Return each order's products in add-to-cart order, including duplicates."""
    return apply_by_group_size(
        star.lines, "order_id", _aggregate_carts, _aggregate_carts_from_counts
    )


def basket_sizes(star: StarSchema) -> DataFrame:
    """Count baskets by size, along with those in which all or no lines are reorders."""
    is_reorder = F.col("reordered") == 1
    baskets = build_baskets(
        star.lines,
        F.bool_and(is_reorder).alias("only_repeats"),
        F.bool_or(is_reorder).alias("any_repeat"),
    ).withColumn("basket_size", F.size("products").cast("bigint"))
    histogram = size_histogram(
        baskets,
        "basket_size",
        F.count_if("only_repeats").alias("all_reordered"),
        F.count_if(~F.col("any_repeat")).alias("none_reordered"),
    )
    return histogram.selectExpr(
        "basket_size",
        "groups AS baskets",
        "all_reordered",
        "none_reordered",
        "groups_up_to / all_groups AS cumulative_share",
    )


def gap_reorder_rates(star: StarSchema) -> DataFrame:
    """Return order count, line count and reorder rate by whole days since the prior order."""
    gap = valid_gap_days()
    gap_days = (
        F.when(gap > MAX_ORDER_GAP_DAYS, MAX_ORDER_GAP_DAYS)
        .otherwise(gap)
        .cast("int")
        .alias("gap_days")
    )
    order_totals = star.lines.groupBy("order_id").agg(*line_totals())
    return (
        star.orders.select("order_id", gap_days)
        .distinct()
        .join(order_totals, "order_id", "left")
        .groupBy("gap_days")
        .agg(F.count("*").alias("orders"), *summed_line_totals())
        .select(
            "gap_days", "orders", "line_count", reorder_rate().alias("reorder_rate")
        )
    )


def position_reorder_rates(star: StarSchema) -> DataFrame:
    """Return line, order and product counts and the reorder rate for each cart position."""
    by_position = star.lines.groupBy("add_to_cart_order")
    order_counts = by_position.agg(F.count_distinct("order_id").alias("orders"))
    product_counts = by_position.agg(
        F.count_distinct("product_id").alias("products"), *line_totals()
    )
    return product_counts.join(order_counts, "add_to_cart_order").select(
        "add_to_cart_order",
        "line_count",
        "orders",
        "products",
        reorder_rate().alias("reorder_rate"),
    )


def basket_overlaps(star: StarSchema) -> DataFrame:
    """Compare a user's consecutive baskets: products kept, added and dropped, and Jaccard index."""
    basket_pairs = build_basket_sequences(star.orders, star.lines).filter(
        F.col("position") > 1
    )
    overlap_size = F.size(F.array_intersect("products", "previous_products")).cast(
        "bigint"
    )
    counts = basket_pairs.withColumn("kept", overlap_size).selectExpr(
        "user_id",
        "order_id",
        "previous_order_id",
        "kept",
        "size(products) - kept AS added",
        "size(previous_products) - kept AS dropped",
    )
    return counts.withColumn("jaccard", F.expr("kept / (kept + added + dropped)"))


def _aggregate_carts(lines: DataFrame) -> DataFrame:
    cart = F.sort_array(F.collect_list(F.struct("add_to_cart_order", "product_id")))
    return lines.groupBy("order_id").agg(
        cart["product_id"].alias("product_ids"),
        F.count("*").alias("line_count"),
        F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
    )


def _aggregate_carts_from_counts(lines: DataFrame) -> DataFrame:
    """Pre-aggregate duplicate lines to reduce the shuffle, then expand them in the final array."""
    line_counts = lines.groupBy("order_id", "add_to_cart_order", "product_id").agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("reordered") == 1).alias("repeats"),
    )
    cart = F.sort_array(
        F.collect_list(F.struct("add_to_cart_order", "product_id", "copies"))
    )
    expanded_items = F.transform(
        cart, lambda item: F.array_repeat(item.product_id, item.copies.cast("int"))
    )
    return line_counts.groupBy("order_id").agg(
        F.flatten(expanded_items).alias("product_ids"),
        F.sum("copies").alias("line_count"),
        F.sum("repeats").alias("reordered_lines"),
    )


def order_cart_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return each order's products in add-to-cart order."""
    return cart_sequences(read_lake_star(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the basket size distribution with all- and no-reorder counts."""
    return basket_sizes(read_lake_star(spark, data_dir))


def reorder_rate_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the reorder rate by days since the prior order."""
    return gap_reorder_rates(read_lake_star(spark, data_dir))


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the reorder rate by cart position."""
    return position_reorder_rates(read_lake_star(spark, data_dir))


def consecutive_basket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the overlap between each user's consecutive baskets."""
    return basket_overlaps(read_lake_star(spark, data_dir))
