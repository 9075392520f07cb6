"""Spark session creation, tuning and job settings."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

GROUP_LIMIT_SETTING = "spark.basketry.groupRowLimit"
DEFAULT_GROUP_LIMIT = 100_000
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 2_000_000

TASK_BYTES_SETTING = "spark.basketry.taskBytes"
DEFAULT_TASK_BYTES = 8 * 2**20
# Inputs below the minimum need no tuning; exceeding the maximum would overload the scheduler.
MIN_TUNED_TASKS = 4
MAX_TUNED_TASKS = 25_000
# Approximate ratio of shuffle size to Parquet size for rows of ids.
SHUFFLE_EXPANSION = 2

# Performance and memory tuning only; these settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str]) -> SparkSession:
    """Return the active session unchanged, or create one with ``settings`` overriding defaults."""
    builder = SparkSession.builder.appName("basketry").config(
        map={**DEFAULT_SETTINGS, **settings}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_group_limit(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for cached data, whose partitions Spark does not coalesce."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    # A single partition would not count as partitioned by key, and joins would shuffle it again.
    return min(
        get_shuffle_partitions(spark),
        max(2, parallelism, row_count // MAX_ROWS_PER_TASK),
    )


def session_for_row_count(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session with the same settings but shuffle partitions sized for ``row_count``."""
    return with_settings(
        spark,
        {"spark.sql.shuffle.partitions": estimate_partition_count(spark, row_count)},
    )


def session_for_data_size(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """Return a session tuned so that larger fact tables produce more tasks, not larger ones.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    Rows of ids grow dozens of times larger when sorted or grouped, so tasks would exceed their
    memory. Finer-grained settings are kept, and ``spark`` is returned if no change is needed.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    if stored_bytes <= MIN_TUNED_TASKS * task_bytes:
        return spark
    task_bytes = max(task_bytes, stored_bytes // MAX_TUNED_TASKS)
    size_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    overrides = {
        key: task_bytes
        for key in size_keys
        if _parse_byte_size(spark.conf.get(key)) > task_bytes
    }
    num_partitions = math.ceil(SHUFFLE_EXPANSION * stored_bytes / task_bytes)
    if num_partitions > get_shuffle_partitions(spark):
        overrides["spark.sql.shuffle.partitions"] = num_partitions
    return with_settings(spark, overrides) if overrides else spark


def with_settings(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session that inherits the settings of ``spark`` and applies ``overrides``."""
    new_session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**inherited, **overrides}.items():
        new_session.conf.set(key, value)
    return new_session


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently; wait for all and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as ``64m`` or ``1024b`` into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
