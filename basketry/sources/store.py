"""Parquet tables with atomic, multi-table commits.

Overwriting a Parquet folder deletes the old data before the new data is committed. Instead, every
write goes to a new folder, and a small JSON manifest (the release) lists the folders in each table.
A release is committed with a single atomic rename, so if a job fails or is killed at any point,
readers still see the previous release::

    <root>/_releases/000000000007.json
    <root>/<table>/write_id=<id>/[<partition column>=<value>/[subfolder=<n>/]]part-*.parquet

Nothing is ever deleted or modified in place.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketry.errors import ConcurrentChangeError, MissingTableError
from basketry.sources.files import HadoopFileSystem
from basketry.sources.scratch import create_local_dataframe

# A partition value, or a (partition value, subfolder) tuple.
Partition = int | date | str | tuple | None

# The folder name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Optional column that subpartitions the data on write. It is dropped on read.
SUBFOLDER = "subfolder"
SMALL_FOLDER_BYTES = 2**30
# Used unless the session sets a codec. Spark's default, Snappy, compresses ID columns poorly.
DEFAULT_CODEC = "zstd"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the DDL schema and the data folders, relative to the store root."""

    schema: str
    folders: list[str]
    partition_column: str | None

    @property
    def partitions(self) -> list[str]:
        """The partition value of each folder in a partitioned table, as a string."""
        return [_parse_partition_path(folder)[0] for folder in self.folders]

    @property
    def writes(self) -> set[str]:
        """The top-level folder of each write that the table still references."""
        return set(map(_get_write_folder, self.folders))

    def folders_of(self, partitions: Iterable[Partition] | None) -> list[str]:
        """Return the folders for the given partitions, or all folders if ``partitions`` is None."""
        if partitions is None:
            return self.folders
        specs = (spec if isinstance(spec, tuple) else (spec,) for spec in partitions)
        selected = {
            tuple(NULL_PARTITION if v is None else str(v) for v in spec)
            for spec in specs
        }
        folder_specs = zip(self.folders, map(_parse_partition_path, self.folders))
        return [
            folder
            for folder, spec in folder_specs
            if spec in selected or spec[:1] in selected
        ]


@dataclass
class Release:
    """A consistent snapshot of all tables in a store, with job metadata in ``notes``."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, StoredTable]
    notes: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise MissingTableError(
                f"no table {name} has been published in {self.root}"
            )
        return self.tables[name]

    def read(
        self, name: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read a table. If ``partitions`` is given, prune all others before listing files."""
        table = self.table(name)
        return _scan(
            self.spark, self.root, name, table.schema, *table.folders_of(partitions)
        )

    def sql(self, name: str) -> str:
        """Build a SQL query that reads the table from any session, without this library."""
        table = self.table(name)
        fields = StructType.fromDDL(table.schema)
        dtypes = [
            (f"`{field.name}`", field.dataType.simpleString()) for field in fields
        ]
        if not table.folders:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in dtypes
            )
            return f"SELECT {nulls} WHERE false"
        columns = ", ".join(
            f"CAST({column} AS {dtype}) AS {column}" for column, dtype in dtypes
        )
        if not table.partition_column:
            return f"SELECT {columns} FROM parquet.`{self.root}/{{{','.join(table.folders)}}}`"
        partitions_by_write = defaultdict(list)
        for folder in table.folders:
            partitions_by_write[_get_write_folder(folder)].append(
                f"'{'/'.join(_parse_partition_path(folder))}'"
            )
        partition_cols = [table.partition_column, SUBFOLDER][
            : len(_parse_partition_path(table.folders[0]))
        ]
        partition_expr = " || '/' || ".join(
            f"nvl(string({col}), '{NULL_PARTITION}')" for col in partition_cols
        )
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{self.root}/{write_folder}`"
            f" WHERE {partition_expr} IN ({', '.join(partition_values)})"
            for write_folder, partition_values in partitions_by_write.items()
        )

    def following_sql(self, name: str) -> str:
        """Like :meth:`sql` for an unpartitioned table, but always query the latest release."""
        columns = ", ".join(StructType.fromDDL(self.table(name).schema).names)
        latest_manifest = "max_by(value, bigint(get_json_object(value, '$.number')))"
        folders_json = f"get_json_object({latest_manifest}, '$.tables.{name}.folders')"
        folders = f"from_json({folders_json}, 'array<string>')"
        return (
            f"SELECT {columns} FROM parquet.`{self.root}/{name}` WHERE array_contains("
            f"(SELECT {folders} FROM text.`{self.root}/_releases`), '{name}/write_id=' || write_id)"
        )


class Draft(Release):
    """An uncommitted release. Its writes are visible only through the draft until it commits."""

    def declare(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist, so that readers can query it."""
        ddl = schema if isinstance(schema, str) else _ddl(schema)
        self.tables.setdefault(name, StoredTable(ddl, [], None))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self._write(name, df, partition_by, kept=[])
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and read back only the new rows."""
        existing_folders = self.tables[name].folders if name in self else []
        new_folders = self._write(name, df, partition_by, existing_folders)
        return _scan(
            self.spark, self.root, name, self.tables[name].schema, *new_folders
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partitions: Iterable[Partition],
    ) -> None:
        """Overwrite the given partitions with ``df`` without rewriting the others."""
        table = self.table(name)
        replaced_folders = set(table.folders_of(partitions))
        retained_folders = [
            folder for folder in table.folders if folder not in replaced_folders
        ]
        self._write(name, df, partition_by, retained_folders)

    def compact(self, name: str, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact the small folders created by appends. Large folders are not rewritten."""
        table = self.table(name)
        fs = HadoopFileSystem(self.spark, self.root)
        partition_col = table.partition_column
        small_by_partition = defaultdict(list)
        for folder in table.folders:
            if fs.size(f"{self.root}/{folder}") < small_bytes:
                small_by_partition[_parse_partition_path(folder)].append(folder)
        to_compact = {
            folder
            for folders in small_by_partition.values()
            if len(folders) > 1
            for folder in folders
        }
        if to_compact:
            df = _scan(self.spark, self.root, name, table.schema, *sorted(to_compact))
            rebalanced_df = (
                df.hint("rebalance", partition_col)
                if partition_col
                else df.hint("rebalance")
            )
            retained_folders = [
                folder for folder in table.folders if folder not in to_compact
            ]
            self._write(name, rebalanced_df, partition_col, retained_folders)

    def drop(self, name: str) -> None:
        """Remove a table from the release if it exists. Its data files are not deleted."""
        self.tables.pop(name, None)

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, kept: list[str]
    ) -> list[str]:
        folder = f"{name}/write_id=r{self.number}-{uuid4().hex[:12]}"
        partition_cols = [
            column for column in (partition_by, SUBFOLDER) if column in df.columns
        ]
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        df.write.parquet(
            f"{self.root}/{folder}", partitionBy=partition_cols, compression=codec
        )
        new_folders, fs = [folder], HadoopFileSystem(self.spark, self.root)
        for _ in partition_cols:
            new_folders = [
                f"{parent}/{child}"
                for parent in new_folders
                for child in fs.names(f"{self.root}/{parent}")
            ]
        schema = _ddl(df.drop(SUBFOLDER).schema)
        self.tables[name] = StoredTable(schema, kept + new_folders, partition_by)
        return new_folders


class TableStore:
    """A folder of tables that are committed together. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        manifest_names = self._files.names(f"{self.root}/_releases")
        self._newest_seen = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def latest(self) -> Release:
        """Return the latest release, or an empty release 0 if none has been committed."""
        number = self._newest_seen
        while self._files.exists(self._release_path(number + 1)):
            number += 1
        self._newest_seen = number
        if not number:
            return Release(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._files.read_text(self._release_path(number)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(
            self.spark, self.root, manifest["number"], tables, manifest["notes"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(name)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft of the next release and commit any changes if the block succeeds."""
        base = self.latest()
        draft = Draft(
            self.spark, self.root, base.number + 1, dict(base.tables), dict(base.notes)
        )
        yield draft
        if (draft.tables, draft.notes) != (base.tables, base.notes):
            self._publish(draft, base)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old or failed writes, for a retention policy to expire.

        Call this only while no job is writing. Do not delete folders that running queries or
        staging views still read.
        """
        tables = self.latest().tables.values()
        referenced = {
            _get_write_folder(folder) for table in tables for folder in table.folders
        }
        return [
            f"{self.root}/{name}/{write_folder}"
            for name in self._files.names(self.root)
            for write_folder in self._files.names(f"{self.root}/{name}")
            if write_folder.startswith("write_id=")
            and f"{name}/{write_folder}" not in referenced
        ]

    def _publish(self, draft: Draft, base: Release) -> None:
        tables = {name: asdict(table) for name, table in draft.tables.items()}
        manifest = json.dumps(
            {"number": draft.number, "tables": tables, "notes": draft.notes}
        )
        try:
            self._files.create_text(self._release_path(draft.number), manifest)
        except FileExistsError as exc:
            message = (
                f"{self.root} moved on from release {base.number} during this change"
            )
            raise ConcurrentChangeError(message) from exc

    def _release_path(self, number: int) -> str:
        return f"{self.root}/_releases/{number:012d}.json"


@lru_cache(maxsize=16)
def _scan(
    spark: SparkSession, root: str, name: str, schema: str, *folders: str
) -> DataFrame:
    """Read the given folders. They are immutable, so later reads reuse the cached file listing."""
    if not folders:
        return create_local_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", f"{root}/{name}")
    return reader.parquet(*(f"{root}/{folder}" for folder in folders)).drop(
        "write_id", SUBFOLDER
    )


def _ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _get_write_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _parse_partition_path(folder: str) -> tuple[str, ...]:
    """Return the partition and subfolder values in a folder path, if present, as strings."""
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[2:])
