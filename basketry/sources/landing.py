"""The landing folder: raw CSV exports as delivered, nested at any depth.

A file is named after its entity, such as ``2025-03/orders.csv``. A very large file may instead be
a folder of that name containing an empty ``_PIECES`` marker and part files (``part-00000``,
``part-00001``, ...), the first of which starts with the header. Files are read in input splits, so
one large file parallelizes as well as many small ones.

Spark's file listing skips names that start with ``_`` or ``.``, so this module lists the folder
itself. Only ``_SUCCESS`` markers and ``.crc`` checksums are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.errors import BasketryError
from basketry.functions.csv_fields import WIDEST_KIND_BY_TYPE
from basketry.schemas import ENTITIES, Entity
from basketry.sources.files import HadoopFileSystem
from basketry.sources.scratch import create_local_dataframe

MULTIPART_MARKER = "_PIECES"
PART_FILE_PATTERN = r"part-[0-9]+"
IGNORED_FILE_PATTERN = r"_SUCCESS|\..+\.crc"
SCHEME_AND_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
BYTE_ORDER_MARK = "﻿"
LINES_SCHEMA = (
    "path string, path_bytes bigint, split_start bigint, bytes int, line_text string"
)


def entity_from_file_name(file_name: Column) -> Column:
    """Extract the entity name from a file name (case-sensitive), or null if none matches."""
    stems = "|".join(entity.name for entity in ENTITIES)
    return F.nullif(
        F.regexp_extract(file_name, rf"(?:^|/)({stems})\.csv\z", 1), F.lit("")
    )


def get_widest_allowed_kinds(entity_name: Column, header: Column) -> Column:
    """Return the widest value kind allowed for each header column.

    The result is null unless the header contains exactly the entity's columns, in any order.
    """
    is_valid_header = F.lit(False)
    for entity in ENTITIES:
        expected = F.lit(sorted(entity.schema.names))
        is_valid_header |= (entity_name == entity.name) & (
            F.sort_array(header) == expected
        )
    kinds = {
        f.name: WIDEST_KIND_BY_TYPE[f.dataType].value
        for entity in ENTITIES
        for f in entity.schema
    }
    kind_by_column = F.map_from_arrays(F.lit(list(kinds)), F.lit(list(kinds.values())))
    return F.when(
        is_valid_header, F.transform(header, lambda name: kind_by_column[name])
    )


def has_byte_order_mark() -> Column:
    """Return whether a ``path`` starts with a BOM, given partial sums of its lines' ``bytes``.

    Spark's reader silently strips the three-byte BOM, so fewer bytes are read than the file size.
    """
    bytes_read = F.sum("bytes").over(Window.partitionBy("file_name", "path"))
    return bytes_read < F.col("path_bytes")


class Landing:
    """The files in a landing folder when it was opened, keyed by relative path."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Mapping[str, list[str]] | None = None,
    ):
        files = HadoopFileSystem(spark, folder)
        self.spark = spark
        self._folder = files.qualified(folder).rstrip("/")
        self._paths = (
            _group_paths_by_file(files.walk(folder)) if paths is None else paths
        )

    def only(self, file_names: Iterable[str]) -> Landing:
        """Return a view of this folder restricted to the given files."""
        return Landing(
            self.spark, self._folder, {name: self._paths[name] for name in file_names}
        )

    def of_entities(self, entities: Sequence[Entity] = ENTITIES) -> Landing:
        """Return a view of this folder restricted to files named after the given entities."""
        csv_names = {f"{entity.name}.csv" for entity in entities}
        return self.only(
            name for name in self._paths if name.rpartition("/")[2] in csv_names
        )

    def files(self) -> DataFrame:
        """Return the ``file_name`` of every file, including empty files."""
        return create_local_dataframe(
            self.spark, [(name,) for name in self._paths], "file_name string"
        )

    def file_name(self, path: Column) -> Column:
        """Map a ``path`` from :meth:`lines` to the name of the CSV file it belongs to."""
        stripped = F.regexp_replace(
            path, rf"{SCHEME_AND_HOST_PATTERN}|/{PART_FILE_PATTERN}\z", ""
        )
        decoded = F.url_decode(F.replace(stripped, F.lit("+"), F.lit("%2B")))
        return F.substr(
            decoded, F.lit(len(re.sub(SCHEME_AND_HOST_PATTERN, "", self._folder)) + 2)
        )

    def lines(self) -> DataFrame:
        """Read the ``line_text``, ``path`` and ``split_start`` of each line in all ``.csv`` files.

        ``bytes`` is the size of the line including its terminator, and ``path_bytes`` is the size
        of the file at ``path``.
        """
        paths = [
            path
            for name, parts in self._paths.items()
            if name.endswith(".csv")
            for path in parts
        ]
        if hidden := [
            path for path in paths if path.rpartition("/")[2].startswith(("_", "."))
        ]:
            raise BasketryError(
                f"Spark cannot open a file with a hidden name: {hidden[0]}"
            )
        if not paths:
            return create_local_dataframe(self.spark, [], LINES_SCHEMA)
        escaped_paths = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{self._folder}/{path}")
            for path in paths
        ]
        return self.spark.read.text(
            escaped_paths, lineSep="\n", recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("path_bytes"),
            F.col("_metadata.file_block_start").alias("split_start"),
            (F.octet_length("value") + 1).alias("bytes"),
            _strip_carriage_return(F.col("value")).alias("line_text"),
        )

    def numbered_lines(self) -> DataFrame:
        """Read the ``file_name``, ``line_no`` and ``line_text`` of each line in all CSV files."""
        lines = self.lines().withColumn("serial", F.monotonically_increasing_id())
        splits = lines.groupBy("path", "path_bytes", "split_start").agg(
            F.min("serial").alias("first_serial"),
            F.count("*").alias("size"),
            F.sum("bytes").alias("bytes"),
        )
        splits = splits.withColumn("file_name", self.file_name(F.col("path")))
        cumulative_window = Window.partitionBy("file_name").orderBy(
            "path", "split_start"
        )
        splits = splits.withColumns(
            {
                "lines_before": F.sum("size").over(cumulative_window) - F.col("size"),
                "is_marked": has_byte_order_mark() & (F.col("split_start") == 0),
            }
        )
        index_in_split = F.col("serial") - F.col("first_serial")
        bom = F.when(F.col("is_marked") & (index_in_split == 0), BYTE_ORDER_MARK)
        return lines.join(splits, ["path", "split_start"]).select(
            "file_name",
            (F.col("lines_before") + index_in_split + 1).alias("line_no"),
            F.concat_ws("", bom, "line_text").alias("line_text"),
        )


def _group_paths_by_file(paths: Sequence[str]) -> dict[str, list[str]]:
    path_components = [path.rpartition("/") for path in paths]
    multipart_folders = {
        folder
        for folder, _, name in path_components
        if folder and name == MULTIPART_MARKER
    }
    paths_by_file = defaultdict(list, {folder: [] for folder in multipart_folders})
    for path, (folder, _, name) in zip(paths, path_components):
        if folder in multipart_folders and re.fullmatch(PART_FILE_PATTERN, name):
            paths_by_file[folder].append(path)
        elif not (
            re.fullmatch(IGNORED_FILE_PATTERN, name)
            or folder in multipart_folders
            and name == MULTIPART_MARKER
        ):
            paths_by_file[path].append(path)
    return dict(paths_by_file)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
