"""Intermediate data, stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.errors import BasketryError
from basketry.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique shared path for data that is needed only while this application runs."""
    parent = _get_application_folder(spark, spark.conf.get(CHECKPOINT_SETTING, None))
    return f"{parent}/{label}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics, so later joins
    broadcast the table if and only if it is small.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, label)
    rows.write.parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete :func:`materialize` results that will not be read again; ignore other DataFrames."""
    for table in tables:
        if folder := _folders.pop(table, None):
            HadoopFileSystem(table.sparkSession, folder).remove_own_folder(folder)


def replace_materialized(previous: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """Run :func:`materialize` on ``rows``, then discard the previous iteration's table."""
    table = materialize(rows, label)
    discard(previous)
    return table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reads need no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@cache
def _get_application_folder(spark: SparkSession, configured: str | None) -> str:
    shared_root = configured or spark.sparkContext.getCheckpointDir()
    if not shared_root:
        if not spark.sparkContext.master.startswith("local"):
            raise BasketryError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_root = tempfile.gettempdir()
    return HadoopFileSystem(spark, shared_root).create_temporary_folder(
        shared_root, "basketry"
    )
