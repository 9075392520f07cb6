"""Exact distinct counts per event-time window for live charts, with no limit on late data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketry.functions.constraints import has_required_values
from basketry.operators.tables import sum_deltas
from basketry.schemas import LINE_FEED, LINE_SCHEMA, ORDER_FEED, ORDER_SCHEMA
from basketry.sources.lake import read_lake_star
from basketry.sources.store import Draft, TableStore
from basketry.streaming.runner import (
    create_exactly_once_writer,
    deduplicate_stream,
    replay,
)

HOURLY_ORDERS = "hourly_orders"
DEPARTMENT_DEMAND = "department_demand"


def track_hourly_orders(store: TableStore, messages: DataFrame) -> DataStreamWriter:
    """Maintain hourly order and user counts, counting messages over two hours late separately."""
    is_late = F.expr("received_at > sent_at + INTERVAL 2 HOURS")
    windowed_df = _assign_windows(
        messages.filter(has_required_values(ORDER_SCHEMA)), "1 hour", "1 hour"
    )
    measures = {
        "orders": F.when(~is_late, F.col("order_id")),
        "users": F.when(~is_late, F.col("user_id")),
        "late_messages": F.when(is_late, F.col("feed_id")),
    }
    return _track_distinct_ids(
        store, HOURLY_ORDERS, windowed_df, ["window_start"], measures
    )


def track_department_demand(
    store: TableStore, messages: DataFrame, products: DataFrame
) -> DataStreamWriter:
    """Maintain order and product counts per department over 24-hour windows sliding by six hours.

    Lines whose product has no department are counted under a null ``department_id``.
    """
    product_departments_df = (
        products.select("product_id", "department_id").dropna().distinct()
    )
    lines_df = messages.filter(has_required_values(LINE_SCHEMA)).join(
        product_departments_df, "product_id", "left"
    )
    windowed_df = _assign_windows(lines_df, "24 hours", "6 hours")
    measures = {"orders": F.col("order_id"), "products": F.col("product_id")}
    group_cols = ["window_start", "department_id"]
    return _track_distinct_ids(
        store, DEPARTMENT_DEMAND, windowed_df, group_cols, measures
    )


def _assign_windows(
    messages: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    windowed_df = messages.withColumn(
        "window", F.window("sent_at", window_duration, slide_duration)
    )
    return windowed_df.withColumn("window_start", F.col("window.start"))


def _track_distinct_ids(
    store: TableStore,
    table: str,
    df: DataFrame,
    group_cols: list[str],
    measures: dict[str, Column],
) -> DataStreamWriter:
    """Maintain the count of distinct non-null IDs for each measure, grouped by ``group_cols``.

    An ID increments a count only in the first batch in which it appears for that group.
    """
    ids_df = df.select(
        *group_cols, F.posexplode(F.array(*measures.values())).alias("measure", "id")
    )
    count_exprs = [
        F.count_if(F.col("measure") == i).alias(name) for i, name in enumerate(measures)
    ]
    with store.change() as draft:
        draft.declare(table, ids_df.groupBy(group_cols).agg(*count_exprs).schema)

    def count_new_ids(batch_df: DataFrame, draft: Draft) -> None:
        deltas_df = batch_df.groupBy(group_cols).agg(*count_exprs)
        draft.replace(
            table,
            sum_deltas([draft.read(table), deltas_df], group_cols, list(measures)),
        )

    new_ids_df = deduplicate_stream(ids_df.filter("id IS NOT NULL"))
    return create_exactly_once_writer(table, new_ids_df, store, count_new_ids)


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a snapshot's order feed and return the hourly counts."""
    return replay(spark, data_dir, track_hourly_orders, ORDER_FEED).read(HOURLY_ORDERS)


def stream_department_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a snapshot's line feed and return demand per department and window."""
    job = partial(
        track_department_demand, products=read_lake_star(spark, data_dir).products
    )
    return replay(spark, data_dir, job, LINE_FEED).read(DEPARTMENT_DEMAND)
