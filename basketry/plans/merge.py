"""Upsert new and corrected rows into the stored facts without a full reload.

A day's messages touch nearly every id range, so rewriting the affected partitions for each
delivery would cost as much as a full reload. Instead, a delivery only updates the fact's small
corrections table, which readers see immediately through merge-on-read. The corrections are
periodically compacted into the affected partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.constraints import has_required_values
from basketry.operators.sieve import BloomFilter
from basketry.operators.tables import get_distinct_partitions, union_all
from basketry.operators.versions import (
    filter_newer_messages,
    get_latest_messages,
    upsert,
)
from basketry.plans.load import (
    SMALL_FILE_ROWS,
    partition_by_range,
    create_warehouse_with_fact,
)
from basketry.schemas import (
    FACT_LINE,
    FACT_ORDER,
    LINE_FEED,
    MESSAGE_VERSION,
    ORDER_FEED,
    Fact,
)
from basketry.session import run_in_parallel
from basketry.sources.feeds import split_daily_deliveries, read_feed
from basketry.sources.scratch import materialize
from basketry.sources.store import Draft, Release
from basketry.sources.warehouse import Warehouse

# Once corrections reach this fraction of a fact's rows, compaction is cheaper than merge-on-read.
COMPACTION_THRESHOLD = 0.1


def merge_deliveries(
    warehouse: Warehouse,
    fact: Fact,
    deliveries: Iterable[DataFrame],
    fold: bool = False,
) -> None:
    """Apply deliveries sequentially, publishing one release for each.

    Compaction runs only when the corrections exceed the threshold, or at the end if ``fold`` is
    set. The result does not depend on how the messages are batched, ordered or duplicated.
    """
    max_corrections = COMPACTION_THRESHOLD * warehouse.read(fact.name).count()
    for messages_df in deliveries:
        with warehouse.change() as draft:
            if apply_delivery(draft, fact, messages_df).count() > max_corrections:
                fold_corrections(draft, fact)
    if fold:
        with warehouse.change() as draft:
            fold_corrections(draft, fact)


def apply_delivery(draft: Draft, fact: Fact, messages_df: DataFrame) -> DataFrame:
    """Upsert messages into the corrections table and return all pending corrections.

    The latest message per key supersedes all rows with that key. Messages older than one already
    applied are ignored, and those missing a required value are quarantined.
    """
    is_valid = has_required_values(fact.schema)
    candidates_df = messages_df.filter(is_valid).select(
        *fact.schema.names, *MESSAGE_VERSION
    )
    if fact.corrections in draft:
        candidates_df = candidates_df.unionByName(draft.read(fact.corrections))
    latest_df = get_latest_messages(candidates_df, fact.key)
    if fact.merge_log in draft:
        latest_df = filter_newer_messages(
            latest_df, draft.read(fact.merge_log), fact.key
        )
    corrections_df, _ = run_in_parallel(
        draft.spark,
        [
            lambda: draft.replace(fact.corrections, latest_df),
            lambda: _quarantine(draft, fact, messages_df.filter(~is_valid)),
        ],
    )
    return corrections_df


def fold_corrections(draft: Draft, fact: Fact) -> None:
    """Compact pending corrections into the fact, rewriting only cells that gain or lose rows."""
    if fact.corrections not in draft:
        return
    key_cols = list(fact.key)
    cell_col = fact.ranges.cell(fact.range_id).alias("cell")
    corrections_df = draft.read(fact.corrections)
    target_cells = get_distinct_partitions(corrections_df, cell_col)
    # Unless the key determines the cell, a correction may move its row out of any other cell.
    existing_df = draft.read(
        fact.name, target_cells if fact.range_id in key_cols else None
    )
    bloom_filter = BloomFilter.of(corrections_df, key_cols[0])
    replaced_df = (
        bloom_filter.passing(existing_df)
        .join(corrections_df, key_cols, "left_semi")
        .select(*key_cols, cell_col)
    )
    replaced_df = materialize(replaced_df.distinct(), "replaced")
    affected_cells = {*target_cells, *get_distinct_partitions(replaced_df, "cell")}
    if affected_cells:
        merged_df = _apply_corrections(
            draft.read(fact.name, affected_cells), corrections_df, bloom_filter, fact
        )
        log_df = _build_merge_log(draft, fact, replaced_df.select(key_cols).distinct())
        run_in_parallel(
            draft.spark,
            [
                lambda: draft.replace_partitions(
                    fact.name, merged_df, fact.range_column, affected_cells
                ),
                lambda: draft.replace(fact.merge_log, log_df),
            ],
        )
    draft.drop(fact.corrections)


def with_provenance(release: Release, fact: Fact) -> DataFrame:
    """Return a compacted fact's rows with their ``origin`` and the ``sent_at`` of their message.

    The origin is ``kept`` if no message was applied, otherwise ``updated`` or ``inserted``.
    """
    fact_df = release.read(fact.name)
    if fact.merge_log not in release:
        return fact_df.selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS sent_at", "'kept' AS origin"
        )
    log_df = release.read(fact.merge_log)
    bloom_filter = BloomFilter.of(log_df, fact.key[0])
    joined_df = bloom_filter.passing(fact_df).join(log_df, list(fact.key), "left")
    return union_all([joined_df, bloom_filter.others(fact_df)]).fillna(
        {"origin": "kept"}
    )


def _apply_corrections(
    existing_df: DataFrame,
    corrections_df: DataFrame,
    bloom_filter: BloomFilter,
    fact: Fact,
) -> DataFrame:
    """Upsert corrections and partition for writing, joining only rows that pass the Bloom filter."""
    fact_df = existing_df.select(fact.schema.names)
    upserted_df = upsert(bloom_filter.passing(fact_df), corrections_df, fact.key)
    unchanged_df = bloom_filter.others(fact_df)
    if existing_df.count() < SMALL_FILE_ROWS * len(existing_df.inputFiles()):
        return partition_by_range(upserted_df.unionByName(unchanged_df), fact)
    return partition_by_range(upserted_df, fact, placed=unchanged_df)


def _quarantine(draft: Draft, fact: Fact, rejected_df: DataFrame) -> None:
    if rejected_df.isEmpty():
        return
    if fact.feed_quarantine in draft:
        rejected_df = rejected_df.join(
            draft.read(fact.feed_quarantine), "feed_id", "left_anti"
        )
    draft.append(fact.feed_quarantine, rejected_df)


def _build_merge_log(
    draft: Draft, fact: Fact, replaced_keys_df: DataFrame
) -> DataFrame:
    entries_df = (
        draft.read(fact.corrections)
        .select(*fact.key, *MESSAGE_VERSION)
        .join(
            replaced_keys_df.withColumn("origin", F.lit("updated")),
            list(fact.key),
            "left",
        )
        .fillna({"origin": "inserted"})
    )
    if fact.merge_log not in draft:
        return entries_df
    return get_latest_messages(
        entries_df.unionByName(draft.read(fact.merge_log)), fact.key
    )


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a snapshot's order feed into its order fact and return the rows with ``origin``."""
    warehouse = create_warehouse_with_fact(spark, data_dir, FACT_ORDER)
    merge_deliveries(
        warehouse, FACT_ORDER, [read_feed(spark, data_dir, ORDER_FEED)], fold=True
    )
    merged_df = with_provenance(warehouse.latest(), FACT_ORDER)
    return merged_df.select(*FACT_ORDER.schema.names, "origin")


def merge_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a snapshot's line feed into its line fact in daily batches and return the result."""
    warehouse = create_warehouse_with_fact(spark, data_dir, FACT_LINE)
    deliveries = split_daily_deliveries(read_feed(spark, data_dir, LINE_FEED))
    merge_deliveries(warehouse, FACT_LINE, deliveries.values(), fold=True)
    return with_provenance(warehouse.latest(), FACT_LINE).select(
        *FACT_LINE.schema.names, "sent_at"
    )
