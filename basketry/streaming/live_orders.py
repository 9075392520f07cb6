"""Streaming jobs that track each user's latest order and join order lines to their orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketry.functions.constraints import has_required_values
from basketry.operators.tables import top_per_group, union_all
from basketry.operators.versions import upsert
from basketry.schemas import (
    LINE_FEED,
    LINE_SCHEMA,
    MESSAGE_VERSION,
    ORDER_FEED,
    ORDER_SCHEMA,
)
from basketry.sources.store import Draft, Release, TableStore
from basketry.streaming.runner import create_exactly_once_writer, replay

LATEST_ORDERS = "user_latest_order"
LATEST_CHANGES = "user_latest_order_changes"
MATCHED_LINES = "matched_lines"
EARLY_LINES = "early_lines"

LATEST_COLUMNS = [
    "order_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "sent_at",
]
# Compact once changes exceed this fraction of the user count. The amortized cost is five rewritten
# rows per change, regardless of table size.
COMPACTION_THRESHOLD = 0.25
MATCH_COLUMNS = ["line_feed_id", "order_feed_id", "order_id", "product_id", "user_id"]
LINE_COLUMNS = ["line_feed_id", "order_id", "product_id"]
MATCH_WINDOW = timedelta(hours=1)
SALT_BUCKETS_PER_ORDER = 4


def track_latest_orders(store: TableStore, messages: DataFrame) -> DataStreamWriter:
    """Maintain each user's order count and the latest message for their highest order number.

    User state never expires, so it is kept in Spark's state store, where the cost of a batch
    depends only on the keys it updates.
    """
    orders_df = messages.filter(has_required_values(ORDER_SCHEMA))
    sort_cols = dict.fromkeys(["order_number", *MESSAGE_VERSION, *LATEST_COLUMNS])
    candidates_df = orders_df.select("user_id", F.struct(*sort_cols).alias("candidate"))
    distinct_orders_df = orders_df.select("user_id", "order_id").dropDuplicates()
    users_df = (
        union_all([candidates_df, distinct_orders_df])
        .groupBy("user_id")
        .agg(
            F.max("candidate").alias("latest"), F.count("order_id").alias("orders_seen")
        )
        .select(
            "user_id", *(f"latest.{name}" for name in LATEST_COLUMNS), "orders_seen"
        )
    )
    with store.change() as draft:
        draft.declare(LATEST_ORDERS, users_df.schema)
    return create_exactly_once_writer(LATEST_ORDERS, users_df, store, _record_changes)


def latest_orders(release: Release) -> DataFrame:
    """Return the current row for each user by upserting pending changes into the base table."""
    if LATEST_CHANGES not in release:
        return release.read(LATEST_ORDERS)
    latest_changes_df = top_per_group(
        release.read(LATEST_CHANGES), "user_id", [F.desc("release")], 1
    )
    return upsert(release.read(LATEST_ORDERS), latest_changes_df, ["user_id"])


def match_lines_to_orders(
    store: TableStore,
    line_messages: DataFrame,
    order_messages: DataFrame,
    parts: int = SALT_BUCKETS_PER_ORDER,
) -> DataStreamWriter:
    """Join each line message to every message for its order sent within an hour of it.

    A stream-stream outer join needs a watermark, which would drop late matches. Instead, this uses
    an inner join with unbounded state and separately stores lines that are unmatched on arrival.
    Each order's lines are salted across ``parts`` buckets; use a high value if a common placeholder
    ID causes skew. The bucket count cannot change once the job has run.
    """
    lines_df = line_messages.filter(has_required_values(LINE_SCHEMA))
    lines_df = lines_df.withColumnRenamed("feed_id", "line_feed_id")
    matched_df = join_line_and_order_messages(
        lines_df, order_messages.filter(has_required_values(ORDER_SCHEMA)), parts
    )
    with store.change() as draft:
        draft.declare(MATCHED_LINES, matched_df.schema)
        draft.declare(EARLY_LINES, lines_df.select(LINE_COLUMNS).schema)
    combined_df = union_all([matched_df, lines_df.select(LINE_COLUMNS)])
    return create_exactly_once_writer(
        MATCHED_LINES, combined_df, store, _record_matches, "append"
    )


def line_matches(release: Release) -> DataFrame:
    """Return all matches, plus unmatched lines with null ``order_feed_id`` and ``user_id``."""
    matched_df = release.read(MATCHED_LINES)
    unmatched_df = release.read(EARLY_LINES).join(
        matched_df, "line_feed_id", "left_anti"
    )
    return union_all([matched_df, unmatched_df])


def join_line_and_order_messages(
    lines_df: DataFrame, orders_df: DataFrame, parts: int
) -> DataFrame:
    """Join line and order messages for the same order sent within ``MATCH_WINDOW`` of each other.

    The join key includes a time bucket to avoid comparing messages that are far apart in time.
    """

    def to_time_bucket(timestamp: Column) -> Column:
        epoch_micros = F.timestamp_diff(
            "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp
        )
        bucket_micros = 2 * MATCH_WINDOW // timedelta(microseconds=1)
        return F.floor(epoch_micros.cast("decimal(20)") / bucket_micros)

    sent_at = F.col("sent_at")
    bucket_keys = {
        "period": to_time_bucket(sent_at),
        "part": F.pmod(F.hash("line_feed_id"), parts),
    }
    lines_df = lines_df.select(*LINE_COLUMNS, "sent_at").withColumns(bucket_keys)
    overlapping_buckets = F.array(
        to_time_bucket(sent_at - MATCH_WINDOW), to_time_bucket(sent_at + MATCH_WINDOW)
    )
    orders_df = orders_df.withColumn("period", F.explode(overlapping_buckets)).select(
        "order_id",
        "period",
        F.explode(F.lit(list(range(parts)))).alias("part"),
        F.col("feed_id").alias("order_feed_id"),
        "user_id",
        sent_at.alias("ordered_at"),
    )
    within_window = F.abs(sent_at - F.col("ordered_at")) <= MATCH_WINDOW
    return (
        lines_df.join(orders_df, ["order_id", *bucket_keys])
        .filter(within_window)
        .select(MATCH_COLUMNS)
    )


def _record_changes(changed: DataFrame, draft: Draft) -> None:
    versioned_df = changed.withColumn("release", F.lit(draft.number))
    draft.append(LATEST_CHANGES, versioned_df.hint("rebalance"))
    user_count, change_count = draft.notes.get(LATEST_CHANGES, (0, 0))
    change_count += changed.count()
    if change_count > COMPACTION_THRESHOLD * user_count:
        user_count = draft.replace(LATEST_ORDERS, latest_orders(draft)).count()
        change_count = 0
        draft.drop(LATEST_CHANGES)
    draft.notes[LATEST_CHANGES] = (user_count, change_count)


def _record_matches(batch: DataFrame, draft: Draft) -> None:
    pairs_df = batch.filter("order_feed_id IS NOT NULL")
    matched_df = draft.append(MATCHED_LINES, pairs_df.hint("rebalance"))
    new_lines_df = batch.filter("order_feed_id IS NULL").select(LINE_COLUMNS)
    draft.append(
        EARLY_LINES,
        new_lines_df.join(matched_df, "line_feed_id", "left_anti").hint("rebalance"),
    )


def stream_user_latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a snapshot's order feed and return each user's latest order."""
    return latest_orders(
        replay(spark, data_dir, track_latest_orders, ORDER_FEED).latest()
    )


def stream_match_lines_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a snapshot's line and order feeds and return the matched and unmatched lines."""
    store = replay(spark, data_dir, match_lines_to_orders, LINE_FEED, ORDER_FEED)
    return line_matches(store.latest())
