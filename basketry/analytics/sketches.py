"""Approximate distinct counts and quantiles from compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.analytics.shoppers import orders_per_user
from basketry.operators.baskets import build_baskets, orders_per_product, purchases
from basketry.operators.tables import union_all
from basketry.sources.lake import read_lake_star
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

BUYER_SKETCHES_TABLE = "product_buyer_sketches"

# 2^14 registers: at most 16 KB per product, with a standard error of 0.8%.
SKETCH_PRECISION = 14
PERCENTILES = [25, 50, 75, 90, 99]
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def store_buyer_sketches(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Store a HyperLogLog sketch of each product's buyers and return the stored table."""
    sketch = F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch")
    sketches = purchases(star.orders, star.lines).groupBy("product_id").agg(sketch)
    with warehouse.change() as transaction:
        return transaction.replace(BUYER_SKETCHES_TABLE, sketches)


def estimate_distinct_buyers(
    sketches: DataFrame, product_groups: DataFrame
) -> DataFrame:
    """Estimate distinct ``buyers`` per product group by merging the products' sketches.

    ``product_groups`` has one ``product_id`` per row; any other columns are grouping keys.
    """
    group_keys = [name for name in product_groups.columns if name != "product_id"]
    buyers = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")
    return sketches.join(product_groups, "product_id").groupBy(group_keys).agg(buyers)


def estimate_category_buyers(sketches: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product, aisle and department, and for the whole catalog."""
    memberships = products.selectExpr(
        "product_id",
        "stack(4, 'product', product_id, 'aisle', aisle_id, 'department', department_id,"
        " 'total', NULL) AS (level, id)",
    )
    return estimate_distinct_buyers(
        sketches, memberships.filter("id IS NOT NULL OR level = 'total'").distinct()
    )


def size_quantiles(star: StarSchema) -> DataFrame:
    """Estimate quantiles of basket size, orders per product and orders per user."""
    order_baskets = build_baskets(star.lines)
    return union_all(
        [
            _estimate_quantiles(
                "products_per_order", order_baskets, F.size("products").cast("bigint")
            ),
            _estimate_quantiles(
                "orders_per_product", orders_per_product(order_baskets), F.col("orders")
            ),
            _estimate_quantiles(
                "orders_per_user", orders_per_user(star.orders), F.col("orders")
            ),
        ]
    )


def _estimate_quantiles(measure: str, df: DataFrame, value: Column) -> DataFrame:
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = df.agg(
        F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias("values")
    )
    by_percentile = F.map_from_arrays(F.lit(PERCENTILES), "values")
    return estimates.select(
        F.lit(measure).alias("measure"),
        F.explode(by_percentile).alias("percent", "value"),
    )


def approx_buyers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake, store per-product sketches and estimate buyers at every category level."""
    star = read_lake_star(spark, data_dir)
    return estimate_category_buyers(
        store_buyer_sketches(create_scratch_warehouse(spark), star), star.products
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and estimate quantiles of basket size and of orders per user and per product."""
    return size_quantiles(read_lake_star(spark, data_dir))
