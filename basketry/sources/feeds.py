"""Recorded change feeds: insert and update messages stored as Parquet alongside a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schemas import Feed
from basketry.sources.files import HadoopFileSystem
from basketry.sources.scratch import new_scratch_folder


def read_messages(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    """Read messages from a Parquet file, or recursively from a folder of Parquet files."""
    return spark.read.schema(feed.schema).parquet(location, recursiveFileLookup=True)


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read all messages recorded for ``feed`` in the snapshot ``folder``."""
    return read_messages(spark, f"{folder}/{feed.name}.parquet", feed)


def write_daily_deliveries(messages: DataFrame) -> dict[date, str]:
    """Write messages to a scratch folder in a single pass, partitioned by arrival date.

    Return the partition path for each date, earliest first.
    """
    spark = messages.sparkSession
    root = new_scratch_folder(spark, "deliveries")
    by_day = messages.withColumn("day", F.to_date("received_at")).hint(
        "rebalance", "day"
    )
    by_day.write.parquet(root, partitionBy="day")
    partitions = HadoopFileSystem(spark, root).names(root)
    return {
        date.fromisoformat(name.removeprefix("day=")): f"{root}/{name}"
        for name in partitions
    }


def split_daily_deliveries(messages: DataFrame) -> dict[date, DataFrame]:
    """Split messages into one DataFrame per arrival date, earliest first."""
    reader = messages.sparkSession.read.schema(messages.schema)
    return {
        day: reader.parquet(folder)
        for day, folder in write_daily_deliveries(messages).items()
    }
