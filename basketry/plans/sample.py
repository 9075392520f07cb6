"""Deterministic sampling of users with their full order histories, for cheap report development."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import total
from basketry.operators.baskets import with_users
from basketry.plans.load import store_fact
from basketry.schemas import DIMENSIONS, FACT_LINE, FACT_ORDER
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

SAMPLE_BUCKETS = 1_000_000


def is_sampled(share: float, seed: int) -> Column:
    """Return a predicate that selects sampled users by hashing only ``user_id`` and the seed."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), "user_id"), SAMPLE_BUCKETS)
        < share * SAMPLE_BUCKETS
    )


def write_sample(
    star: StarSchema, target: Warehouse, share: float = 0.1, seed: int = 0
) -> None:
    """Overwrite the facts in ``target`` with all orders and order lines of the sampled users."""
    with target.change() as draft:
        orders_df = store_fact(
            draft, FACT_ORDER, star.orders.filter(is_sampled(share, seed))
        )
        order_ids_df = materialize(
            orders_df.select("order_id").distinct(), "sampled_orders"
        )
        store_fact(
            draft, FACT_LINE, star.lines.join(order_ids_df, "order_id", "left_semi")
        )


def copy_dimensions(star: StarSchema, target: Warehouse) -> None:
    """Copy all dimensions in full to ``target`` so that reports can be built there."""
    with target.change() as draft:
        for name in DIMENSIONS:
            draft.replace(name, star.table(name))


def count_user_orders_and_lines(star: StarSchema) -> DataFrame:
    """Count each user's order rows and the lines in those orders."""
    line_counts_df = star.lines.groupBy("order_id").agg(
        F.count("*").alias("line_count")
    )
    user_orders_df = with_users(
        line_counts_df, star.orders, F.count("*").alias("order_rows"), how="left"
    )
    return user_orders_df.groupBy("user_id").agg(
        F.sum("order_rows").alias("order_rows"), total("line_count").alias("line_count")
    )


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of a lake's users into a scratch warehouse and count their orders and lines."""
    target = create_scratch_warehouse(spark)
    write_sample(read_lake_star(spark, data_dir), target)
    return count_user_orders_and_lines(target.star())
