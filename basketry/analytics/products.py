"""Product-level analyses: buyer retention, repurchase intervals and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import (
    build_basket_sequences,
    build_baskets,
    explode_products,
    with_order_timeline,
    order_timing,
    orders_per_product,
    with_users,
)
from basketry.operators.scans import (
    Scan,
    Scanner,
    scan_per_group,
    choose_global_scanner,
)
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.star import StarSchema

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def buyer_retention(star: StarSchema) -> DataFrame:
    """Return each product's repeat buyer count and next-basket repurchase rate."""

    def aggregate_per_buyer(basket_sequences: DataFrame, _: Scanner) -> DataFrame:
        retained_products = F.coalesce(
            F.array_intersect("products", "previous_products"), F.array()
        )
        # array_union lists retained products first, so an index below kept_count identifies them.
        items = basket_sequences.withColumn("kept", retained_products).select(
            "user_id",
            (F.col("position") < F.col("basket_count")).alias("has_next"),
            F.size("kept").alias("kept_count"),
            F.posexplode(F.array_union("kept", "products")).alias(
                "place", "product_id"
            ),
        )
        return items.groupBy("user_id", "product_id").agg(
            F.count("*").alias("baskets"),
            F.count_if("has_next").alias("chances"),
            F.count_if(F.col("place") < F.col("kept_count")).alias("kept"),
        )

    return (
        build_basket_sequences(star.orders, star.lines, aggregate_per_buyer)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.col("baskets") >= 2).alias("repeat_buyers"),
            F.sum("chances").alias("chances"),
            F.sum("kept").alias("kept"),
        )
        .withColumn("next_basket_rate", F.try_divide("kept", "chances"))
    )


def repurchase_days(star: StarSchema) -> DataFrame:
    """Return each product's mean and exact median days between a user's consecutive purchases."""

    def compute_intervals(baskets: DataFrame, scanner: Scanner) -> DataFrame:
        purchases = with_order_timeline(baskets, scanner).select(
            "user_id",
            "position",
            F.col("days_since_first").alias("day"),
            explode_products(),
        )
        lag_scan = Scan(
            ["user_id", "product_id"], ["position"], previous={"before": F.col("day")}
        )
        return (
            scanner(purchases, lag_scan)
            .selectExpr("product_id", "day - before AS days")
            .dropna()
        )

    baskets_with_users = with_users(
        build_baskets(star.lines), star.orders, *order_timing(), how="left"
    )
    intervals = scan_per_group(
        baskets_with_users, "user_id", compute_intervals, sized_like=star.orders
    )
    histogram = intervals.groupBy("product_id", "days").count()
    return scan_per_group(
        materialize(histogram, "intervals"), "product_id", _summarize_days
    )


def abc_classes(star: StarSchema) -> DataFrame:
    """Rank catalog products by order count and assign ABC classes by cumulative share."""
    catalog = star.products.select("product_id").dropna().distinct()
    sales = catalog.join(
        orders_per_product(build_baskets(star.lines)), "product_id", "left"
    ).fillna(0)
    order_count = F.col("orders")
    ranking_scan = Scan(
        [],
        ["negated_orders", "product_id"],
        running={"rank": F.lit(1), "sold_so_far": order_count},
        total={"sold": order_count},
    )
    scanner = choose_global_scanner(star.products)
    ranked = scanner(sales.withColumn("negated_orders", -order_count), ranking_scan)
    preceding_sales = F.col("sold_so_far") - order_count
    abc_class = (
        F.when(order_count == 0, "unsold")
        .when(preceding_sales * 100 < F.col("sold") * CLASS_A_PERCENT, "A")
        .when(preceding_sales * 100 < F.col("sold") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "orders",
        "rank",
        F.try_divide("sold_so_far", "sold").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _summarize_days(histogram: DataFrame, scanner: Scanner) -> DataFrame:
    count, days = F.col("count"), F.col("days")
    cumulative_scan = Scan(
        ["product_id"], ["days"], running={"up_to": count}, total={"intervals": count}
    )
    lower_median = F.min(F.when(F.col("up_to") * 2 >= F.col("intervals"), days))
    upper_median = F.min(F.when(F.col("up_to") * 2 > F.col("intervals"), days))
    return (
        scanner(histogram, cumulative_scan)
        .groupBy("product_id", "intervals")
        .agg(
            (F.sum(days * count) / F.sum(count)).alias("mean_days"),
            ((lower_median + upper_median) / 2).alias("median_days"),
        )
    )


def product_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return buyer retention metrics per product."""
    return buyer_retention(read_lake_star(spark, data_dir))


def product_repurchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return repurchase intervals per product, for scheduling reminders."""
    return repurchase_days(read_lake_star(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return each product's ABC class, for assortment planning."""
    return abc_classes(read_lake_star(spark, data_dir))
