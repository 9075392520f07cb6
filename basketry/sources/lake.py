"""The data lake: the six source entities stored as typed Parquet, otherwise unmodified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.constraints import has_required_values
from basketry.schemas import DIMENSIONS, FACTS, Entity
from basketry.session import session_for_data_size
from basketry.sources.files import HadoopFileSystem
from basketry.sources.store import TableStore
from basketry.star import StarSchema


def raw_zone(spark: SparkSession, lake_folder: str) -> TableStore:
    """Return the raw zone, where ingest jobs write one table per entity under ``raw/<entity>``."""
    return TableStore(spark, f"{lake_folder}/raw")


class Lake:
    """A point-in-time view of a lake, as of when it was opened.

    The folder is either the output of an ingest job or a snapshot, which stores each entity as
    ``<table>.parquet``. Reads use a session that :func:`session_for_data_size` tunes to the size
    of the orders and lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._raw = raw_zone(spark, folder).latest()
        self._folder = self._raw.root.removesuffix("/raw")
        locations = [
            location
            for fact in FACTS.values()
            for entity in fact.entities
            if entity.name in self._raw or not self._raw.tables
            for location in self._locations(entity)
        ]
        self.spark = session_for_data_size(
            spark, HadoopFileSystem(spark, self._folder).total_size(*locations)
        )

    def read(self, *entities: Entity) -> DataFrame:
        """Read all rows of entities that share a schema, matching columns by name."""
        locations = [
            location for entity in entities for location in self._locations(entity)
        ]
        return self.spark.read.schema(entities[0].schema).parquet(*locations)

    def sql(self, entity: Entity, following: bool = False) -> str:
        """Return a plain SQL query for an entity's rows, using the schema of its files.

        If ``following`` is true, the query reads the lake's latest data each time it runs.
        """
        if self._raw.tables:
            return (self._raw.following_sql if following else self._raw.sql)(
                entity.name
            )
        return f"SELECT * FROM parquet.`{self._locations(entity)[0]}`"

    def star(self) -> StarSchema:
        """Return a star schema of the rows a warehouse load would store, read from the lake."""
        return StarSchema(self._star_table)

    def _locations(self, entity: Entity) -> list[str]:
        if not self._raw.tables:
            return [f"{self._folder}/{entity.table}.parquet"]
        return [
            f"{self._raw.root}/{folder}"
            for folder in self._raw.table(entity.name).folders
        ]

    def _star_table(self, name: str) -> DataFrame:
        if name in DIMENSIONS:
            return self.read(DIMENSIONS[name])
        return self.read(*FACTS[name].entities).filter(
            has_required_values(FACTS[name].schema)
        )


def read_lake_star(spark: SparkSession, folder: str) -> StarSchema:
    """Read a lake or snapshot folder as a star schema, without loading a warehouse."""
    return Lake(spark, folder).star()
