"""Incremental ingestion of CSV files from the landing folder into the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketry.functions.measures import total
from basketry.operators.tables import iter_batches, union_all
from basketry.plans.ingest import (
    INGEST_REPORT,
    REPORT_SCHEMA,
    convert_files,
    create_missing_entities,
)
from basketry.schemas import ENTITIES
from basketry.sources.archive import ORDER_ARCHIVE, read_archives, restore_files
from basketry.sources.files import HadoopFileSystem
from basketry.sources.lake import raw_zone
from basketry.sources.landing import Landing
from basketry.sources.scratch import new_scratch_folder
from basketry.streaming.runner import run_available_now, split_into_replay_groups

MOST_FILES_PER_BATCH = 1_000
POLL_INTERVAL = "10 seconds"


def ingest_arrivals(
    spark: SparkSession, landing_folder: str, lake_folder: str
) -> DataStreamWriter:
    """Append each new file to its entity table exactly once, or reject and report the whole file.

    Spark's file source ignores names that start with ``_`` or ``.``, so each trigger lists the
    landing folder directly. A file is new if it is not in the ingest report; its report row and
    its records are committed together. Files must arrive atomically, by renaming either the file
    or its folder of part files.
    """
    raw_store = raw_zone(spark, lake_folder)
    with raw_store.change() as draft:
        draft.declare(INGEST_REPORT, REPORT_SCHEMA)
        create_missing_entities(draft, ENTITIES)

    def append_new_files(_trigger_df: DataFrame, _batch_id: int) -> None:
        landing = Landing(spark, landing_folder)
        new_files_df = landing.files().join(
            raw_store.read(INGEST_REPORT), "file_name", "left_anti"
        )
        for files in iter_batches(
            new_files_df.orderBy("file_name"), MOST_FILES_PER_BATCH
        ):
            batch = landing.only(file.file_name for file in files)
            with raw_store.change() as draft:
                convert_files(batch, ENTITIES, draft, replace=False)

    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = trigger_df.writeStream.foreachBatch(append_new_files).trigger(
        processingTime=POLL_INTERVAL
    )
    return writer.option(
        "checkpointLocation", f"{raw_store.root}/_checkpoints/arrival_ticks"
    )


def arrival_summary(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Count loaded files, rejected files and lake rows for each entity that received a file."""
    release = raw_zone(spark, lake_folder).latest()
    row_count_dfs = [
        release.read(e.name).agg(
            F.lit(e.name).alias("entity"), F.count("*").alias("lake_rows")
        )
        for e in ENTITIES
    ]
    return (
        union_all([release.read(INGEST_REPORT), *row_count_dfs])
        .groupBy("entity")
        .agg(
            F.count_if(F.col("status") == "loaded").alias("files_loaded"),
            F.count_if(F.col("status") != "loaded").alias("files_refused"),
            total("lake_rows").alias("lake_rows"),
        )
        .filter("files_loaded + files_refused > 0")
    )


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a snapshot's archived order files into a scratch lake in groups and summarize it."""
    root = new_scratch_folder(spark, "arrivals")
    pending_folder = f"{root}/waiting"
    landing_folder = f"{root}/landing"
    lake_folder = f"{root}/lake"
    fs = HadoopFileSystem(spark, root)
    fs.create_folder(landing_folder)
    writer = ingest_arrivals(spark, landing_folder, lake_folder)
    for file_names in split_into_replay_groups(
        restore_files(read_archives(spark, data_dir, ORDER_ARCHIVE), pending_folder)
    ):
        for name in file_names:
            fs.move(f"{pending_folder}/{name}", f"{landing_folder}/{name}")
        run_available_now(writer)
    return arrival_summary(spark, lake_folder)
