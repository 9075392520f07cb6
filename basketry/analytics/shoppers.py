"""User-level analyses: order history, engagement, retention and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import line_totals, reorder_rate, summed_line_totals
from basketry.operators.baskets import (
    build_basket_sequences,
    build_baskets,
    explode_products,
    with_order_timeline,
    order_timing,
    purchases,
    with_users,
)
from basketry.operators.scans import Scan, Scanner, scan_per_group
from basketry.operators.tables import size_histogram, top_per_group
from basketry.sources.lake import read_lake_star
from basketry.star import StarSchema


def first_and_last_orders(star: StarSchema) -> DataFrame:
    """Return each user's first and last order by order number, as IDs are not chronological."""
    per_order = star.orders.groupBy("user_id", "order_id").agg(
        F.min("order_number").alias("lowest"), F.max("order_number").alias("highest")
    )
    first = F.min(F.struct("lowest", "order_id"))
    last = F.max(F.struct("highest", "order_id"))
    return per_order.groupBy("user_id").agg(
        first["order_id"].alias("first_order_id"),
        first["lowest"].alias("first_order_number"),
        last["order_id"].alias("last_order_id"),
        last["highest"].alias("last_order_number"),
        F.count("*").alias("orders"),
    )


def orders_per_user(orders: DataFrame) -> DataFrame:
    """Return each user's distinct order count as ``orders``."""
    return orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"))


def engagement_profiles(star: StarSchema) -> DataFrame:
    """Return each user's order count, purchase volume, reorder rate and activity percentile."""
    baskets_with_users = with_users(
        build_baskets(star.lines, *line_totals()), star.orders, how="left"
    )
    items = baskets_with_users.select(
        "*", F.posexplode_outer("products").alias("place", "product_id")
    )
    # Keep order totals on the first item only, so one aggregation yields sums and product counts.
    first_item_totals = {
        name: F.when(F.col("place") == 0, F.col(name))
        for name in ("line_count", "reordered_sum")
    }
    user_totals = (
        items.withColumns(first_item_totals)
        .groupBy("user_id")
        .agg(
            *summed_line_totals(),
            F.count("line_count").alias("filled_orders"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    order_counts = orders_per_user(star.orders)
    percentiles = size_histogram(order_counts, "orders").selectExpr(
        "orders", "groups_up_to / all_groups AS activity_percentile"
    )
    return user_totals.join(order_counts.join(percentiles, "orders"), "user_id").select(
        "user_id",
        "orders",
        "line_count",
        "products",
        F.try_divide("line_count", "filled_orders").alias("lines_per_order"),
        reorder_rate().alias("reorder_rate"),
        "activity_percentile",
    )


def order_timelines(star: StarSchema) -> DataFrame:
    """Compute each order's days since the user's first order, as the source has no order dates."""

    def build_timelines(orders: DataFrame, scanner: Scanner) -> DataFrame:
        return with_order_timeline(
            orders.groupBy("user_id", "order_id").agg(*order_timing()), scanner
        )

    return scan_per_group(star.orders, "user_id", build_timelines).select(
        "user_id",
        "order_id",
        "order_number",
        "position",
        "gap_days",
        "days_since_first",
    )


def retention_curve(star: StarSchema) -> DataFrame:
    """Return the number of users reaching each order count and the share who order again."""
    histogram = size_histogram(orders_per_user(star.orders), "orders")
    users_reaching = F.col("all_groups") - F.col("groups_up_to") + F.col("groups")
    return histogram.select(
        F.col("orders").alias("depth"),
        F.col("groups").alias("users_ending"),
        users_reaching.alias("users_reaching"),
        (users_reaching / F.col("all_groups")).alias("reach_share"),
        ((users_reaching - F.col("groups")) / users_reaching).alias("continue_rate"),
    )


def product_histories(star: StarSchema) -> DataFrame:
    """Return purchase frequency, recency and longest streak for each user and product."""
    group_keys = ["user_id", "product_id"]

    def aggregate_histories(basket_sequences: DataFrame, scanner: Scanner) -> DataFrame:
        items = basket_sequences.select(
            "user_id", "basket_count", "position", explode_products()
        )
        running_counts = scanner(
            items, Scan(group_keys, ["position"], running={"times": F.lit(1)})
        )
        # Gaps and islands: the count of baskets without the product is constant within a streak.
        streaks = running_counts.groupBy(
            *group_keys, "basket_count", F.col("position") - F.col("times")
        ).agg(F.count("*").alias("length"), F.min("position").alias("start"))
        return streaks.groupBy(*group_keys, "basket_count").agg(
            F.sum("length").alias("baskets"),
            F.min("start").alias("first_position"),
            F.max(F.col("start") + F.col("length") - 1).alias("last_position"),
            F.max("length").alias("longest_streak"),
        )

    return build_basket_sequences(
        star.orders, star.lines, aggregate_histories
    ).selectExpr(
        *group_keys,
        "baskets",
        "first_position",
        "last_position",
        "basket_count - last_position AS baskets_since",
        "longest_streak",
        "baskets / (basket_count - first_position + 1) AS buy_rate",
    )


def favourite_products(star: StarSchema, size: int = 10) -> DataFrame:
    """Return each user's most repurchased catalog products, breaking ties by recency."""
    user_purchases = purchases(
        star.orders, star.lines, F.max("order_number").alias("order_number")
    )
    repurchased = (
        user_purchases.groupBy("user_id", "product_id")
        .agg(
            F.count("*").alias("orders"),
            F.max("order_number").alias("last_order_number"),
        )
        .filter(F.col("orders") >= 2)
        .join(star.products.select("product_id").distinct(), "product_id")
    )
    sort_keys = [F.desc("orders"), F.desc("last_order_number"), "product_id"]
    return top_per_group(repurchased, "user_id", sort_keys, size).select(
        "user_id", "rank", "product_id", "orders", "last_order_number"
    )


def user_first_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return each user's first and last order."""
    return first_and_last_orders(read_lake_star(spark, data_dir))


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return engagement metrics per user."""
    return engagement_profiles(read_lake_star(spark, data_dir))


def user_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return each order's days since the user's first order."""
    return order_timelines(read_lake_star(spark, data_dir))


def user_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return user retention by order count."""
    return retention_curve(read_lake_star(spark, data_dir))


def user_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return purchase history metrics for each user and product."""
    return product_histories(read_lake_star(spark, data_dir))


def buy_again_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return each user's top ten buy-again recommendations."""
    return favourite_products(read_lake_star(spark, data_dir))
