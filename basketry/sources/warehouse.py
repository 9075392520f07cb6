"""The warehouse: a Spark database backed by a table store.

Every stored table is exposed as a view of the same name in the database, so dashboards and ad hoc
SQL do not depend on this library.
"""

from __future__ import annotations

import atexit
import re
from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.ranges import Cell
from basketry.operators.versions import upsert
from basketry.schemas import FACTS, Fact
from basketry.session import session_for_data_size, run_in_parallel
from basketry.sources.scratch import new_scratch_folder
from basketry.sources.store import Draft, Release, TableStore
from basketry.star import StarSchema


class Warehouse(TableStore):
    """The warehouse called ``name``, created if it does not exist.

    A new warehouse is stored at ``location``, or under ``spark.sql.warehouse.dir`` by default.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(
                f"a warehouse name is a plain SQL identifier, not {name!r}"
            )
        self.name = name
        location_clause = f" LOCATION {location!r}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")
        database_info = dict(spark.sql(f"DESCRIBE DATABASE {name}").collect())
        super().__init__(spark, database_info["Location"])
        self._sized_folders: set[str] = set()

    def latest(self) -> Release:
        """Return the latest release, with a session tuned to the size of its fact tables.

        See :func:`session_for_data_size`.
        """
        release = super().latest()
        fact_tables = [release.table(name) for name in FACTS if name in release]
        folders = {
            f"{self.root}/{folder}" for table in fact_tables for folder in table.writes
        }
        if folders != self._sized_folders:
            self.spark = session_for_data_size(
                self.spark, self._files.total_size(*folders)
            )
            self._sized_folders = folders
        return replace(release, spark=self.spark)

    def star(self) -> StarSchema:
        """Return the star schema from the latest release."""
        return read_stored_star(self.latest())

    def define_view(self, view_name: str, query: str) -> None:
        """Create a view, or alter an existing one in place so that it stays available."""
        exists = self.spark.catalog.tableExists(f"{self.name}.{view_name}")
        self.spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {self.name}.{view_name} AS {query}"
        )

    def register_views(self) -> None:
        """Point all views at the latest release. Required in a new session without a metastore."""
        self._switch_views(self._view_queries(self.latest()))

    def _publish(self, draft: Draft, base: Release) -> None:
        super()._publish(draft, base)
        old_queries = self._view_queries(base)
        new_queries = self._view_queries(draft)
        self._switch_views(dict(new_queries.items() - old_queries.items()))
        for name in old_queries.keys() - new_queries.keys():
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name}.{name}")

    def _switch_views(self, queries: dict[str, str]) -> None:
        tasks = {
            name: partial(self.define_view, name, query)
            for name, query in queries.items()
        }
        # Fact views depend on their corrections views, so define those first.
        correction_tasks = [
            tasks.pop(f.corrections) for f in FACTS.values() if f.corrections in tasks
        ]
        run_in_parallel(self.spark, correction_tasks)
        run_in_parallel(self.spark, tasks.values())

    def _view_queries(self, release: Release) -> dict[str, str]:
        queries = {name: release.sql(name) for name in release.tables}
        for fact in FACTS.values():
            if fact.staging in release.notes:
                queries[fact.staging] = release.notes[fact.staging]
            if fact.corrections in release:
                corrections_view = f"{self.name}.{fact.corrections}"
                queries[fact.name] = _build_merge_on_read_sql(
                    fact, queries[fact.name], corrections_view
                )
        return queries


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse whose database and files are removed on application exit."""
    warehouse = Warehouse(
        spark, f"scratch_{uuid4().hex}", new_scratch_folder(spark, "warehouse")
    )
    # Use the metastore client because, unlike SQL, it still works after the session is stopped.
    metastore = spark._jsparkSession.sharedState().externalCatalog()
    if_exists = True
    cascade = True
    atexit.register(metastore.dropDatabase, warehouse.name, if_exists, cascade)
    return warehouse


def read_stored_star(release: Release) -> StarSchema:
    """Return the star schema as of the given release."""
    return StarSchema(
        lambda name: (
            read_fact(release, FACTS[name]) if name in FACTS else release.read(name)
        )
    )


def read_fact(
    release: Release, fact: Fact, partitions: Iterable[Cell] | None = None
) -> DataFrame:
    """Read a fact table and upsert all pending corrections.

    ``partitions`` prunes only the base table, not the corrections.
    """
    base_df = release.read(fact.name, partitions).select(fact.schema.names)
    if fact.corrections not in release:
        return base_df
    return upsert(base_df, release.read(fact.corrections), fact.key)


def _build_merge_on_read_sql(fact: Fact, base_query: str, corrections_view: str) -> str:
    columns = ", ".join(fact.schema.names)
    return f"""
        SELECT {columns}, {fact.range_column}
        FROM ({base_query}) LEFT ANTI JOIN {corrections_view} USING ({", ".join(fact.key)})
        UNION ALL
        SELECT {columns}, {fact.ranges.sql(fact.range_id)} FROM {corrections_view}
    """
