"""First job: convert landing CSV files to typed Parquet in the lake.

Each file is loaded or rejected as a whole, because a partial load would silently distort every
report. Files are read twice and never shuffled: once to validate, once to convert the valid ones.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.csv_fields import (
    split_raw_fields,
    get_record_error,
    infer_field_kinds,
    mask_digits,
    split_record,
    cast_field,
)
from basketry.functions.measures import total
from basketry.operators.tables import iter_batches, union_all
from basketry.schemas import ENTITIES, ORDERS, PRODUCTS, Entity
from basketry.session import run_in_parallel
from basketry.sources.archive import (
    CATALOG_ARCHIVE,
    ORDER_ARCHIVE,
    to_archived_name,
    restore_landing,
)
from basketry.sources.lake import Lake, raw_zone
from basketry.sources.landing import (
    Landing,
    entity_from_file_name,
    has_byte_order_mark,
    get_widest_allowed_kinds,
)
from basketry.sources.scratch import (
    discard,
    create_local_dataframe,
    materialize,
    new_scratch_folder,
)
from basketry.sources.store import Draft

logger = logging.getLogger(__name__)

INGEST_REPORT = "ingest_report"
REPORT_SCHEMA = "file_name string, entity string, status string, rows_loaded bigint"
HEADER_CANDIDATE_PATTERN = r'\A[a-z_",]++\z'
# Spark holds all paths of a scan in memory during planning, so files are scanned in batches.
MOST_FILES_PER_SCAN = 10_000


def ingest(
    spark: SparkSession,
    landing_folder: str,
    lake_folder: str,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Overwrite the entities in the lake with the valid files from the landing folder.

    An entity with no valid files keeps its existing rows, and all entities are published together.
    Returns the stored report, one row per file: its ``entity``, ``rows_loaded`` and ``status``
    (``bad_name``, ``bad_header``, ``bad_record`` or ``loaded``). Files for entities that were not
    requested are skipped.
    """
    zone = raw_zone(spark, lake_folder)
    with zone.change() as draft:
        convert_files(Landing(spark, landing_folder), entities, draft, replace=True)
        create_missing_entities(draft, entities)
    return draft.read(INGEST_REPORT)


def convert_files(
    landing: Landing, entities: Sequence[Entity], draft: Draft, *, replace: bool
) -> None:
    """Validate the landing files, then write the report and the valid files' records to the draft.

    Tables are overwritten if ``replace`` is true, and appended to otherwise.
    """
    file_statuses = materialize(_validate_files(landing, entities), "verdicts")
    write_table = draft.replace if replace else draft.append
    is_valid = F.col("status") == "loaded"

    def convert_entity(entity: Entity) -> None:
        valid_files = file_statuses.filter(is_valid & (F.col("entity") == entity.name))
        sorted_files = valid_files.select("header", "file_name").sortWithinPartitions(
            "header"
        )
        for batch_index, files in enumerate(
            iter_batches(sorted_files, MOST_FILES_PER_SCAN)
        ):
            files_by_header = defaultdict(list)
            for header, name in files:
                files_by_header[header].append(name)
            records = (
                _parse_records(landing.only(files_by_header[h]), h, entity)
                for h in files_by_header
            )
            write_batch = draft.append if batch_index else write_table
            write_batch(entity.name, union_all(records))

    def write_report() -> None:
        if (
            rejected_count := write_table(INGEST_REPORT, file_statuses.drop("header"))
            .filter(~is_valid)
            .count()
        ):
            logger.warning(
                "%s files were refused; the table %s says why",
                rejected_count,
                INGEST_REPORT,
            )

    try:
        run_in_parallel(
            landing.spark,
            [*(partial(convert_entity, entity) for entity in entities), write_report],
        )
    finally:
        discard(file_statuses)


def create_missing_entities(draft: Draft, entities: Sequence[Entity]) -> None:
    """Write an empty file for each entity missing from the lake, so views can infer its schema."""
    spark = draft.spark
    missing = [entity for entity in entities if entity.name not in draft]
    writes = [
        partial(draft.replace, e.name, create_local_dataframe(spark, [], e.schema))
        for e in missing
    ]
    run_in_parallel(spark, writes)


def _validate_files(landing: Landing, entities: Sequence[Entity]) -> DataFrame:
    files = landing.files().withColumn(
        "entity", entity_from_file_name(F.col("file_name"))
    )
    in_scope = F.col("entity").isNull() | F.col("entity").isin(
        [entity.name for entity in entities]
    )
    # In a valid file, the header is the only line that fails record validation.
    status = (
        F.when(F.col("entity").isNull(), "bad_name")
        .when(F.col("header").isNull(), "bad_header")
        .when((F.col("faulty_lines") > 1) | F.col("is_marked"), "bad_record")
        .otherwise("loaded")
    )
    file_stats = files.filter(in_scope).join(
        _summarize_files(landing.of_entities(entities)), "file_name", "left"
    )
    return file_stats.select(
        "file_name",
        "entity",
        status.alias("status"),
        F.when(status == "loaded", F.col("records")).otherwise(0).alias("rows_loaded"),
        "header",
    )


def _summarize_files(landing: Landing) -> DataFrame:
    """Return each file's header (null if invalid) and its counts of valid and invalid lines."""
    line = F.col("line_text")
    split_keys = ["path", "path_bytes", "split_start"]
    extent_aggs = [F.sum("bytes").alias("bytes"), F.min("serial").alias("serial")]
    line_patterns = (
        landing.lines()
        .withColumn("serial", F.monotonically_increasing_id())
        .groupBy(*split_keys, mask_digits(line).alias("line_text"))
        .agg(F.count("*").alias("lines"), *extent_aggs)
        .groupBy(
            *split_keys,
            (line == "").alias("blank"),
            infer_field_kinds(line).alias("shape"),
            F.when(line.rlike(HEADER_CANDIDATE_PATTERN), line).alias("text"),
        )
        .agg(F.sum("lines").alias("lines"), *extent_aggs)
        .withColumn("file_name", landing.file_name(F.col("path")))
        .withColumn("is_marked", has_byte_order_mark())
    )
    file_window = Window.partitionBy("file_name").orderBy(
        "path", "split_start", "serial"
    )
    header = F.first(F.when(~F.col("is_marked"), F.col("text"))).over(file_window)
    allowed_kinds = get_widest_allowed_kinds(F.col("entity"), F.col("columns"))
    is_invalid = get_record_error(F.col("shape"), F.col("kinds")).isNotNull()
    return (
        line_patterns.withColumn("header", header)
        .withColumn("entity", entity_from_file_name(F.col("file_name")))
        .withColumn("columns", split_record(F.col("header")))
        .withColumn("kinds", allowed_kinds)
        .filter(~F.col("blank") | F.col("is_marked"))
        .groupBy(
            "file_name",
            F.when(F.col("kinds").isNotNull(), F.col("header")).alias("header"),
        )
        .agg(
            total(F.when(is_invalid, F.col("lines"))).alias("faulty_lines"),
            total(F.when(~is_invalid, F.col("lines"))).alias("records"),
            F.bool_or("is_marked").alias("is_marked"),
        )
    )


def _parse_records(valid_files: Landing, header: str, entity: Entity) -> DataFrame:
    """Parse files that share a header into typed records, mapping fields by column name."""
    line = F.col("line_text")
    column_names = header.replace('"', "").split(",")
    lines = valid_files.lines().filter((line != "") & (line != header))
    typed_columns = [
        cast_field(
            F.col("fields")[column_names.index(field.name)], field.dataType
        ).alias(field.name)
        for field in entity.schema
    ]
    return lines.select(split_raw_fields(line).alias("fields")).select(typed_columns)


def ingest_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived files of a snapshot into a scratch lake and report on each file."""
    landing = restore_landing(spark, data_dir, ORDER_ARCHIVE, CATALOG_ARCHIVE)
    report = ingest(spark, landing, new_scratch_folder(spark, "lake"))
    return report.withColumn("file_name", to_archived_name("file_name"))


def csv_orders_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a snapshot's archived order files into a scratch lake and return the orders."""
    return _ingest_archived(spark, data_dir, ORDER_ARCHIVE, ORDERS)


def csv_products_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a snapshot's archived product files into a scratch lake and return the products."""
    return _ingest_archived(spark, data_dir, CATALOG_ARCHIVE, PRODUCTS)


def _ingest_archived(
    spark: SparkSession, data_dir: str, archive: str, entity: Entity
) -> DataFrame:
    lake_folder = new_scratch_folder(spark, "lake")
    ingest(spark, restore_landing(spark, data_dir, archive), lake_folder, [entity])
    return Lake(spark, lake_folder).read(entity)
