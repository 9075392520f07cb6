"""Dashboard metrics: totals, distributions, top products and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.measures import (
    to_percentage,
    reorder_rate,
    share_of_total,
    summed_line_totals,
    total,
)
from basketry.operators.baskets import (
    build_baskets,
    explode_products,
    orders_per_product,
    with_users,
)
from basketry.operators.bitsets import members, build_bitsets, union_bitsets
from basketry.operators.tables import top_per_group, union_all
from basketry.plans.reports import product_line_totals, reorder_report
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import create_local_dataframe
from basketry.star import StarSchema

CATEGORY_PATH = ["department_id", "aisle_id", "product_id"]
CATEGORY_LEVELS = ["total", "department", "aisle", "product"]
TIME_SLOT = ["order_dow", "order_hour_of_day"]


def headline_totals(star: StarSchema) -> DataFrame:
    """Return one row with distinct order and user counts, line count and reorder percentage."""
    order_metrics = star.orders.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("total_users"),
    )
    line_metrics = star.lines.agg(
        F.count("*").alias("total_lines"),
        to_percentage(F.avg("reordered")).alias("reordered_percentage"),
    )
    metrics = union_all([order_metrics, line_metrics])
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def orders_by_hour(star: StarSchema) -> DataFrame:
    """Return the distinct order count and share of orders for each hour of day."""
    return _count_orders_by(star.orders, "order_hour_of_day")


def orders_by_weekday(star: StarSchema) -> DataFrame:
    """Return the distinct order count and share of orders for each day of week."""
    return _count_orders_by(star.orders, "order_dow")


def orders_by_department(star: StarSchema) -> DataFrame:
    """Count distinct orders and users per department."""
    department_bitsets = _departments_per_order(star)
    order_bitsets = _filter_known_orders(department_bitsets, star)
    user_bitsets = union_bitsets(with_users(department_bitsets, star.orders), "user_id")
    counts = (
        members(union_all([order_bitsets, user_bitsets]), "department_id")
        .groupBy("department_id")
        .agg(F.count("order_id").alias("orders"), F.count("user_id").alias("users"))
    )
    with_names = counts.join(star.departments.distinct(), "department_id")
    return with_names.select("department_id", "department", "orders", "users")


def department_reorder_rates(star: StarSchema) -> DataFrame:
    """Return the line count and reorder percentage for each department."""
    product_departments = star.products.select("product_id", "department_id").distinct()
    totals = (
        product_line_totals(star.lines)
        .join(product_departments, "product_id")
        .groupBy("department_id")
        .agg(*summed_line_totals())
    )
    return totals.join(star.departments.distinct(), "department_id").select(
        "department_id",
        "department",
        "line_count",
        to_percentage(reorder_rate()).alias("reordered_percentage"),
    )


def top_products(star: StarSchema, size: int = 10) -> DataFrame:
    """Return the top ``size`` rows of the reorder report, ranked by order count."""
    sort_keys = [
        F.desc("num_of_order"),
        F.asc("product_id"),
        F.asc_nulls_last("product_name"),
    ]
    top_n = reorder_report(star).orderBy(sort_keys).limit(size)
    rank = F.row_number().over(Window.orderBy(sort_keys)).alias("rank")
    return top_n.select(
        rank, "product_id", "product_name", "num_of_order", "reordered_percentage"
    )


def top_products_per_aisle(star: StarSchema, size: int = 5) -> DataFrame:
    """Return each aisle's top products and the share of the aisle's baskets containing each."""
    product_aisles = star.products.select("product_id", "aisle_id").dropna().distinct()
    lines_with_aisles = star.lines.join(
        build_bitsets(product_aisles, "product_id", "aisle_id"), "product_id"
    )
    order_aisles = members(union_bitsets(lines_with_aisles, "order_id"), "aisle_id")
    aisle_order_counts = order_aisles.groupBy("aisle_id").agg(
        F.count("*").alias("visits")
    )
    sales = orders_per_product(build_baskets(star.lines)).join(
        product_aisles, "product_id"
    )
    top_n = top_per_group(sales, "aisle_id", [F.desc("orders"), "product_id"], size)
    return top_n.join(aisle_order_counts, "aisle_id").selectExpr(
        "aisle_id", "rank", "product_id", "orders", "orders / visits AS aisle_share"
    )


def category_drilldown(star: StarSchema) -> DataFrame:
    """Count distinct orders, users and products overall and per department, aisle and product.

    A rollup with three distinct counts would shuffle every line twelve times. Instead, the
    products of each order and user are sorted by category path, and only the first row in each
    category is counted. The counts are exact.
    """
    product_categories = star.products.select(CATEGORY_PATH).distinct()
    order_baskets = build_baskets(star.lines)
    user_products = with_users(order_baskets, star.orders).select(
        "user_id", explode_products()
    )
    user_baskets = user_products.groupBy("user_id").agg(
        F.collect_set("product_id").alias("products")
    )
    first_visit_counts = union_all(
        [
            _count_first_visits_by_depth(
                _filter_known_orders(order_baskets, star),
                product_categories,
                "order_id",
                "orders",
            ),
            _count_first_visits_by_depth(
                user_baskets, product_categories, "user_id", "users"
            ),
        ]
    )
    counts_by_depth = first_visit_counts.withColumn(
        "depth", F.explode(F.lit([0, 1, 2, 3]))
    )
    total_row = create_local_dataframe(
        product_categories.sparkSession, [(0,)], "depth int"
    )
    depth = F.col("depth")
    category_cols = [
        F.when(depth > i, F.col(name)).alias(name)
        for i, name in enumerate(CATEGORY_PATH)
    ]
    is_first_visit = depth >= F.col("entered_at")
    return (
        union_all([counts_by_depth, total_row])
        .groupBy(F.lit(CATEGORY_LEVELS)[depth].alias("level"), *category_cols)
        .agg(
            total(F.when(is_first_visit, F.col("orders"))).alias("orders"),
            total(F.when(is_first_visit, F.col("users"))).alias("users"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def department_time_cube(star: StarSchema) -> DataFrame:
    """Cube exact order and user counts by department, weekday and hour; null means all values."""
    department_bitsets = with_users(
        _departments_per_order(star), star.orders, by=TIME_SLOT
    )
    total_row = create_local_dataframe(
        department_bitsets.sparkSession, [(None,)], "department_id bigint"
    )
    return (
        union_all(
            [
                _explode_cube_cells(department_bitsets, "order_id"),
                _explode_cube_cells(department_bitsets, "user_id"),
                total_row,
            ]
        )
        .groupBy("department_id", *TIME_SLOT)
        .agg(F.count("order_id").alias("orders"), F.count("user_id").alias("users"))
    )


def _count_orders_by(orders: DataFrame, column: str) -> DataFrame:
    counts = orders.groupBy(column).agg(F.count_distinct("order_id").alias("orders"))
    return counts.withColumn("share", share_of_total(counts, "orders"))


def _departments_per_order(star: StarSchema) -> DataFrame:
    """Build a bitset of each order's departments, with a null member for the overall total."""
    product_departments = star.products.dropna(
        subset=["product_id", "department_id"]
    ).selectExpr("product_id", "explode(array(department_id, NULL)) AS department_id")
    product_bitsets = build_bitsets(product_departments, "product_id", "department_id")
    return union_bitsets(star.lines.join(product_bitsets, "product_id"), "order_id")


def _filter_known_orders(per_order: DataFrame, star: StarSchema) -> DataFrame:
    return per_order.join(star.orders.select("order_id").distinct(), "order_id")


def _count_first_visits_by_depth(
    product_sets: DataFrame, product_categories: DataFrame, id_col: str, name: str
) -> DataFrame:
    """Count orders or users per product, by the shallowest category depth that is new to them."""
    window = Window.partitionBy(id_col).orderBy(CATEGORY_PATH)
    first_visit_depth = F.when(F.lag("product_id").over(window).isNull(), 0)
    for depth, column in enumerate(CATEGORY_PATH, start=1):
        first_visit_depth = first_visit_depth.when(
            ~F.lag(column).over(window).eqNullSafe(F.col(column)), depth
        )
    return (
        product_sets.select(id_col, explode_products())
        .join(product_categories, "product_id")
        .withColumn("entered_at", first_visit_depth)
        .groupBy(*CATEGORY_PATH, "entered_at")
        .agg(F.count("*").alias(name))
    )


def _explode_cube_cells(department_bitsets: DataFrame, id_col: str) -> DataFrame:
    """Return one row per order or user for each cube cell it belongs to."""
    weekday, hour = TIME_SLOT
    grouping_sets = [
        [id_col, "word", *time_cols]
        for time_cols in ([weekday, hour], [weekday], [hour], [])
    ]
    period_bitsets = department_bitsets.groupingSets(
        grouping_sets, *grouping_sets[0]
    ).agg(F.bit_or("bits").alias("bits"))
    return members(period_bitsets, "department_id")


def dash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return order, user and line totals with the reorder percentage."""
    return headline_totals(read_lake_star(spark, data_dir))


def dash_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the distribution of orders by hour of day."""
    return orders_by_hour(read_lake_star(spark, data_dir))


def dash_orders_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the distribution of orders by day of week."""
    return orders_by_weekday(read_lake_star(spark, data_dir))


def dash_orders_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return distinct order and user counts per department."""
    return orders_by_department(read_lake_star(spark, data_dir))


def dash_reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the reorder percentage per department."""
    return department_reorder_rates(read_lake_star(spark, data_dir))


def dash_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the top ten products with their reorder percentages."""
    return top_products(read_lake_star(spark, data_dir))


def dash_top_products_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return the top five products per aisle."""
    return top_products_per_aisle(read_lake_star(spark, data_dir))


def dash_category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and return counts at every category level, as distinct counts are non-additive."""
    return category_drilldown(read_lake_star(spark, data_dir))


def dash_department_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and pre-aggregate counts for every department, weekday and hour filter."""
    return department_time_cube(read_lake_star(spark, data_dir))
