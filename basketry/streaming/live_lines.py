"""Streaming jobs that store order line messages and incrementally update reorder percentages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketry.functions.constraints import has_required_values
from basketry.functions.measures import to_percentage, reorder_rate
from basketry.operators.tables import sum_deltas, get_distinct_partitions
from basketry.schemas import FACT_LINE, LINE_FEED, LINE_SCHEMA, MESSAGE_VERSION
from basketry.sources.store import Draft, TableStore
from basketry.streaming.runner import (
    create_exactly_once_writer,
    deduplicate_stream,
    replay,
    with_batch_number,
)

LINE_MESSAGES = "line_messages"
LINE_QUARANTINE = "line_quarantine"
REVISITED_SLOTS = "revisited_slots"
LIVE_PERCENTAGES = "live_reordered_percentage"

MESSAGE_COLUMNS = ["sent_at", *LINE_SCHEMA.names]
SLOT_KEY = list(FACT_LINE.key)
PERCENTAGE_SCHEMA = "product_id bigint, line_count bigint, reordered_sum double, reordered_percentage double"


def store_line_messages(store: TableStore, messages: DataFrame) -> DataStreamWriter:
    """Deduplicate messages with no lateness limit, append valid ones and quarantine the rest."""
    is_valid = has_required_values(LINE_SCHEMA)
    # Redeliveries differ only in these columns, so set them to null except on quarantined rows.
    delivery_cols = {
        name: F.when(~is_valid, F.col(name)) for name in ("feed_id", "received_at")
    }
    with store.change() as draft:
        draft.declare(LINE_MESSAGES, messages.select(MESSAGE_COLUMNS).schema)

    def append_batch(batch_df: DataFrame, draft: Draft) -> None:
        valid_df = batch_df.filter(is_valid).select(MESSAGE_COLUMNS)
        draft.append(LINE_MESSAGES, valid_df.hint("rebalance"))
        draft.append(LINE_QUARANTINE, batch_df.filter(~is_valid).hint("rebalance"))

    deduplicated_df = deduplicate_stream(messages.withColumns(delivery_cols))
    return create_exactly_once_writer(
        LINE_MESSAGES, deduplicated_df, store, append_batch
    )


def track_reorder_percentages(
    store: TableStore, messages: DataFrame
) -> DataStreamWriter:
    """Maintain each product's reorder percentage using the latest line for each cart slot.

    A correction retracts the line it replaces, even if that line had a different product. The state
    for a slot holds its latest line and its line as of its first batch. Only a slot seen in three
    or more batches needs a lookup of its previous line, which reads just the partition written by
    that slot's previous batch.
    """
    versioned_line = F.struct(*MESSAGE_VERSION, "product_id", "reordered")
    slots = (
        with_batch_number(messages.filter(has_required_values(LINE_SCHEMA)))
        .groupBy(SLOT_KEY)
        .agg(
            F.max(versioned_line).alias("line"),
            F.max(F.struct(-F.col("batch"), versioned_line.alias("line")))[
                "line"
            ].alias("first_line"),
            F.sort_array(F.collect_set("batch"), asc=False).alias("batches"),
        )
    )
    with store.change() as draft:
        draft.declare(REVISITED_SLOTS, _get_revisited_slots(slots).schema)
        draft.declare(LIVE_PERCENTAGES, PERCENTAGE_SCHEMA)
    return create_exactly_once_writer(
        LIVE_PERCENTAGES, slots, store, _update_percentages
    )


def _update_percentages(slots: DataFrame, draft: Draft) -> None:
    draft.append(
        REVISITED_SLOTS, _get_revisited_slots(slots).hint("rebalance"), "batch"
    )
    additions_df = slots.selectExpr(
        "line.product_id", "1L AS line_count", "line.reordered AS reordered_sum"
    )
    retractions_df = _get_previous_lines(slots, draft).selectExpr(
        "line.product_id", "-1L AS line_count", "-line.reordered AS reordered_sum"
    )
    input_dfs = [draft.read(LIVE_PERCENTAGES), additions_df, retractions_df]
    totals_df = sum_deltas(input_dfs, ["product_id"], ["line_count", "reordered_sum"])
    percentages_df = totals_df.withColumn(
        "reordered_percentage", to_percentage(reorder_rate())
    )
    draft.replace(LIVE_PERCENTAGES, percentages_df)


def _get_revisited_slots(slots: DataFrame) -> DataFrame:
    return slots.filter("size(batches) > 1").selectExpr(
        *SLOT_KEY, "line", "batches[0] AS batch"
    )


def _get_previous_lines(slots: DataFrame, draft: Draft) -> DataFrame:
    lookup_keys_df = slots.filter("size(batches) > 2").selectExpr(
        *SLOT_KEY, "get(batches, 1) AS batch"
    )
    history_df = draft.read(
        REVISITED_SLOTS, get_distinct_partitions(lookup_keys_df, "batch")
    )
    previous_df = history_df.join(
        lookup_keys_df, [*SLOT_KEY, "batch"], "left_semi"
    ).select("line")
    return previous_df.union(slots.filter("size(batches) = 2").select("first_line"))


def stream_load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a snapshot's line feed and return the stored messages."""
    store = replay(spark, data_dir, store_line_messages, LINE_FEED)
    return store.read(LINE_MESSAGES).select(MESSAGE_COLUMNS)


def stream_reordered_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a snapshot's line feed and return the reorder percentage for each product."""
    store = replay(spark, data_dir, track_reorder_percentages, LINE_FEED)
    return store.read(LIVE_PERCENTAGES).drop("reordered_sum")
