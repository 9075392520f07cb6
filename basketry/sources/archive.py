"""Line archives: past landing files stored as rows of ``file_name``, ``line_no`` and ``line_text``.

An archive can be validated directly, or restored to files for re-ingestion.
"""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import run_in_parallel
from basketry.sources.files import HadoopFileSystem
from basketry.sources.landing import IGNORED_FILE_PATTERN, MULTIPART_MARKER
from basketry.sources.scratch import new_scratch_folder

ORDER_ARCHIVE = "order_csv_lines"
CATALOG_ARCHIVE = "catalog_csv_lines"
ARCHIVE_SCHEMA = "file_name string, line_no bigint, line_text string"
LINES_PER_PART = 250_000


def read_archives(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read the lines of the named archives in ``folder``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        *(f"{folder}/{n}.parquet" for n in names)
    )


def restore_files(
    lines: DataFrame, folder: str, piece_lines: int = LINES_PER_PART
) -> list[str]:
    """Write archived lines back as files under ``folder`` and return their relative paths.

    A large file is restored as a folder of part files, so that no single task writes all of it.
    Characters that are unsafe in a path are percent-encoded; :func:`to_archived_name` decodes them.
    """
    spark = lines.sparkSession
    staging_folder = new_scratch_folder(spark, "pieces")
    lines_with_part = lines.withColumn("piece", F.floor(F.col("line_no") / piece_lines))
    sorted_lines = lines_with_part.repartition(
        "file_name", "piece"
    ).sortWithinPartitions("file_name", "piece", "line_no")
    sorted_lines.drop("line_no").write.partitionBy("file_name", "piece").text(
        staging_folder, lineSep="\r\n"
    )
    files = HadoopFileSystem(spark, staging_folder)
    moves = [
        partial(_move_restored_file, files, f"{staging_folder}/{name}", folder)
        for name in files.names(staging_folder)
    ]
    return run_in_parallel(spark, moves)


def restore_landing(spark: SparkSession, folder: str, *names: str) -> str:
    """Restore the named archives in ``folder`` to a scratch landing folder and return its path."""
    landing = new_scratch_folder(spark, "landing")
    HadoopFileSystem(spark, landing).create_folder(landing)
    restore_files(read_archives(spark, folder, *names), landing)
    return landing


def to_archived_name(restored_name: Column | str) -> Column:
    """Decode a restored file name to its original name in the archive."""
    return F.url_decode(restored_name)


def _move_restored_file(files: HadoopFileSystem, partition: str, folder: str) -> str:
    file_name = unquote(partition.rpartition("/file_name=")[2])
    relative_path = "/".join(
        _escape_path_segment(segment) for segment in file_name.split("/")
    )
    part_folders = sorted(
        files.names(partition), key=lambda name: int(name.removeprefix("piece="))
    )
    for index, part_folder in enumerate(part_folders):
        (part_file,) = files.names(f"{partition}/{part_folder}")
        suffix = f"/part-{index:09d}" if len(part_folders) > 1 else ""
        files.move(
            f"{partition}/{part_folder}/{part_file}",
            f"{folder}/{relative_path}{suffix}",
        )
    if len(part_folders) > 1:
        files.create_text(f"{folder}/{relative_path}/{MULTIPART_MARKER}", "")
    return relative_path


def _escape_path_segment(segment: str) -> str:
    """Percent-encode a segment to prevent path traversal and collisions with marker file names."""
    encoded = quote(segment, safe="")
    is_reserved = re.fullmatch(
        rf"\.\.?|{IGNORED_FILE_PATTERN}|{MULTIPART_MARKER}", encoded
    )
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if is_reserved else encoded
