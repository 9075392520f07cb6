"""Deduplication and upserts for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.schemas import MESSAGE_VERSION


def get_latest_messages(messages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest message for each key.

    Uses an aggregate rather than a window, so a key with many messages is reduced to one row per
    task before the shuffle.
    """
    sort_columns = dict.fromkeys([*MESSAGE_VERSION, *messages.columns])
    latest = F.max(F.struct([name for name in sort_columns if name not in key])).alias(
        "winner"
    )
    return (
        messages.groupBy(*key)
        .agg(latest)
        .select(*key, "winner.*")
        .select(messages.columns)
    )


def filter_newer_messages(
    messages: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the messages that are newer than every version of their key in ``existing``."""
    source = messages.alias("offered")
    target = existing.alias("held")
    key_conditions = [F.col(f"offered.{name}") == F.col(f"held.{name}") for name in key]
    source_version = F.struct(*(f"offered.{name}" for name in MESSAGE_VERSION))
    target_version = F.struct(*(f"held.{name}" for name in MESSAGE_VERSION))
    return source.join(
        target, [*key_conditions, target_version >= source_version], "left_anti"
    )


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all ``updates`` plus the ``target`` rows whose key has no update."""
    unchanged = target.join(updates.select(*key), list(key), "left_anti").select(
        target.columns
    )
    return unchanged.unionByName(updates.select(target.columns))
