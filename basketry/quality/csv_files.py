"""Line-level CSV quality checks for upstream data providers.

Both checks take rows of ``file_name``, ``line_no`` and ``line_text``, either from a line archive
or from ``Landing.numbered_lines()`` for the files in a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.csv_fields import (
    FieldKind,
    find_first_invalid_field,
    plain_record_pattern,
    get_record_error,
    infer_field_kinds,
    mask_digits,
    split_record,
)
from basketry.functions.measures import total
from basketry.sources.archive import CATALOG_ARCHIVE, ORDER_ARCHIVE, read_archives
from basketry.sources.landing import entity_from_file_name, get_widest_allowed_kinds
from basketry.sources.scratch import materialize, new_scratch_folder
from basketry.sources.store import TableStore

BAD_LINES = "bad_lines"
TYPE_BY_KIND = {
    FieldKind.EMPTY: "empty",
    FieldKind.INTEGER: "bigint",
    FieldKind.DECIMAL: "double",
    FieldKind.OVERSIZED_NUMBER: "double",
    FieldKind.TEXT: "string",
}


def find_bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that make ingestion reject a file, with the reason and offending column.

    If a file's header is invalid, only that line is reported, as its records cannot be interpreted.
    """
    entity = entity_from_file_name(F.col("file_name"))
    line = F.col("line_text")
    allowed_kinds = F.col("kinds")
    headers_df = (
        _extract_headers(lines_df)
        .filter(entity.isNotNull())
        .withColumn("kinds", get_widest_allowed_kinds(entity, F.col("columns")))
        .withColumn("plain", plain_record_pattern(allowed_kinds))
    )
    is_header = F.col("line_no") == F.col("header_no")
    # Unlike ``rlike``, ``regexp_instr`` recompiles its pattern only when it changes between rows.
    needs_parsing = (line != "") & (F.regexp_instr(line, F.col("plain")) == 0)
    candidates_df = lines_df.join(headers_df, "file_name").filter(
        F.when(allowed_kinds.isNull(), is_header).otherwise(~is_header & needs_parsing)
    )
    # Exploding a single-element array stops Spark from repeating the parse in every condition.
    parsed_df = candidates_df.withColumn(
        "shape", F.explode(F.array(infer_field_kinds(line)))
    )
    reason = F.when(is_header, "bad_header").otherwise(
        get_record_error(F.col("shape"), allowed_kinds)
    )
    invalid_col = F.col("columns")[
        find_first_invalid_field(F.col("shape"), allowed_kinds) - 1
    ]
    return parsed_df.filter(reason.isNotNull()).select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        F.when(reason == "bad_number", invalid_col).alias("column_name"),
        "line_text",
    )


def quarantine_bad_lines(lines_df: DataFrame, quarantine_folder: str) -> DataFrame:
    """Overwrite the quarantine table with the :func:`find_bad_lines` output and read it back."""
    with TableStore(lines_df.sparkSession, quarantine_folder).change() as draft:
        return draft.replace(BAD_LINES, find_bad_lines(lines_df))


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, to detect schema drift."""
    headers_df = _extract_headers(lines_df).filter(
        F.col("file_name").endswith(".csv") & (F.col("header") != "")
    )
    line = F.col("line_text")
    patterns_df = (
        lines_df.join(headers_df, "file_name")
        .filter((F.col("line_no") != F.col("header_no")) & (line != ""))
        .groupBy("file_name", mask_digits(line).alias("line_text"))
        .agg(F.count("*").alias("values"), F.max(F.size("columns")).alias("width"))
        .withColumn("shape", infer_field_kinds(line))
        .filter(F.size("shape") == F.col("width"))
    )
    # With an inner explode, Spark would infer a filter that parses every line before aggregation.
    kinds_df = patterns_df.select(
        "file_name", "values", F.posexplode_outer("shape").alias("index", "kind")
    )
    columns_df = headers_df.select(
        "file_name", F.posexplode("columns").alias("index", "column_name")
    )
    widest_kind = F.coalesce(F.max("kind"), F.lit(FieldKind.EMPTY.value))
    is_empty = F.col("kind") == FieldKind.EMPTY.value
    return (
        columns_df.join(kinds_df, ["file_name", "index"], "left")
        .groupBy("file_name", (F.col("index") + 1).alias("position"), "column_name")
        .agg(
            F.lit([TYPE_BY_KIND[kind] for kind in FieldKind])[widest_kind].alias(
                "inferred_type"
            ),
            total(F.when(~is_empty, F.col("values"))).alias("filled"),
            total(F.when(is_empty, F.col("values"))).alias("empty"),
        )
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line. Joining on the minimum line number avoids sorting full rows."""
    min_line_numbers_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    first_lines_df = lines_df.join(
        materialize(min_line_numbers_df, "first_lines"), ["file_name", "line_no"]
    )
    headers_df = first_lines_df.select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.col("line_text").alias("header"),
        split_record(F.col("line_text")).alias("columns"),
    )
    return materialize(headers_df, "headers")


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bad lines in a snapshot's archived files to a scratch quarantine and return them."""
    lines_df = read_archives(spark, data_dir, ORDER_ARCHIVE, CATALOG_ARCHIVE)
    return quarantine_bad_lines(lines_df, new_scratch_folder(spark, "quarantine"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each archived file in a snapshot, for comparison before a load."""
    return infer_column_types(
        read_archives(spark, data_dir, ORDER_ARCHIVE, CATALOG_ARCHIVE)
    )
