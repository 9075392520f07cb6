"""Shared streaming utilities: a file source, an exactly-once sink, and replay of recorded feeds.

Messages can arrive arbitrarily late, so watermarks cannot be used to expire state. Job state is
kept in Spark's state store (on disk with RocksDB), where the cost of a batch depends only on the
keys it touches. Tables that grow with message volume are append-only and are not rescanned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from basketry.schemas import Feed
from basketry.session import (
    DEFAULT_SETTINGS,
    get_shuffle_partitions,
    session_for_row_count,
    with_settings,
)
from basketry.sources.feeds import write_daily_deliveries, read_feed
from basketry.sources.files import HadoopFileSystem
from basketry.sources.scratch import cached, new_scratch_folder
from basketry.sources.store import Draft, TableStore

T = TypeVar("T")
BatchStep = Callable[[DataFrame, Draft], None]

MAX_BYTES_PER_BATCH = 256 * 2**30
REPLAY_GROUPS = 3
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
MOST_MESSAGES_IN_MEMORY = 250_000


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of modification time."""
    # By default, Spark ignores new files that are more than a week older than the latest file.
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def read_feed_stream(spark: SparkSession, inbox: str, feed: Feed) -> DataFrame:
    """Stream a feed's messages from the Parquet files that arrive in the ``inbox`` folder."""
    reader = create_file_stream_reader(spark).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.schema(feed.schema).parquet(inbox)


def create_exactly_once_writer(
    job: str,
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: BatchStep,
    mode: str = "update",
) -> DataStreamWriter:
    """Create a writer that commits each batch of a streaming aggregation or join as one release.

    The batch ID is committed atomically with the batch's output, so a committed batch that Spark
    retries after a crash is detected and skipped. The checkpoint for ``job`` is kept inside the
    store, because neither is valid without the other.
    """
    last_batch_key = f"last_batch_of_{job}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.latest().notes.get(last_batch_key, -1):
            # Upstream state is committed only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Cache so that state is updated only once, however often the batch is read. Coalesce to
        # drop the batch's sort order, which makes Spark 4.1 fail when reading the cache.
        unsorted_df = batch_df.coalesce(get_shuffle_partitions(store.spark))
        with cached(unsorted_df) as cached_df, store.change() as draft:
            apply_batch(cached_df, draft)
            draft.notes[last_batch_key] = batch_id

    writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(mode)
    return writer.option("checkpointLocation", f"{store.root}/_checkpoints/{job}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def with_batch_number(stream_df: DataFrame) -> DataFrame:
    """Add a ``batch`` column that increases with each micro-batch and is stable across retries."""
    return stream_df.withColumn("batch", F.unix_millis(F.current_timestamp()))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Uses an aggregation because, unlike ``dropDuplicates``, it combines duplicates before the
    shuffle.
    """
    flagged_df = (
        with_batch_number(stream_df)
        .groupBy(stream_df.columns)
        .agg(F.expr("min(batch) = max(batch) AS new"))
    )
    return flagged_df.filter("new").drop("new")


def split_into_replay_groups(items: Sequence[T]) -> list[Sequence[T]]:
    """Split ``items`` into at most ``REPLAY_GROUPS`` consecutive groups."""
    group_size = math.ceil(len(items) / REPLAY_GROUPS) or 1
    return [
        items[start : start + group_size] for start in range(0, len(items), group_size)
    ]


def session_for_state(spark: SparkSession, messages: int) -> SparkSession:
    """Return a session with a state store configured for the given number of messages.

    Spark's default provider keeps all state on the heap, where large state causes GC pressure on
    the executors. Large state therefore uses RocksDB, unless the session already sets a provider.
    """
    # Each state partition adds overhead to every batch, and Spark never coalesces them.
    spark = session_for_row_count(spark, messages)
    if messages <= MOST_MESSAGES_IN_MEMORY:
        return spark
    rocksdb_conf = {
        STATE_STORE_SETTING: DEFAULT_SETTINGS[STATE_STORE_SETTING],
        # This progress metric requires an extra lookup for every row written.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    session_conf = spark.conf.getAll
    return with_settings(
        spark,
        {key: rocksdb_conf[key] for key in rocksdb_conf.keys() - session_conf.keys()},
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *feeds: Feed,
) -> TableStore:
    """Run ``job(store, *streams)`` over recorded feeds and return its scratch store.

    Messages are delivered a few days at a time in their original arrival order, and the job
    restarts from its checkpoint for each group of days.
    """
    message_count = sum(read_feed(spark, data_dir, feed).count() for feed in feeds)
    spark = session_for_state(spark, message_count)
    root = new_scratch_folder(spark, "replay")
    fs = HadoopFileSystem(spark, root)
    store = TableStore(spark, f"{root}/store")
    paths_by_feed = {
        feed: write_daily_deliveries(read_feed(spark, data_dir, feed)) for feed in feeds
    }
    for feed in feeds:
        fs.create_folder(f"{root}/{feed.name}")
    writer = job(
        store, *(read_feed_stream(spark, f"{root}/{feed.name}", feed) for feed in feeds)
    )
    for days in split_into_replay_groups(sorted(set().union(*paths_by_feed.values()))):
        for feed, paths_by_day in paths_by_feed.items():
            for day in paths_by_day.keys() & days:
                fs.move(paths_by_day[day], f"{root}/{feed.name}/{day}")
        run_available_now(writer)
    return store
