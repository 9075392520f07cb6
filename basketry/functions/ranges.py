"""Integer-range partitioning of ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Cell = tuple[int | None, int]


@dataclass(frozen=True)
class IdRanges:
    """Equal-width range partitions over ``[start, end)``. All other ids go to the null partition.

    The null partition can grow to hold most of a table, so blocks of ``run`` consecutive ids are
    assigned round-robin to ``subfolders``. A (partition, subfolder) pair is a *cell*, the unit of
    lookups and rewrites.
    """

    start: int = 0
    end: int = 40_000_000
    width: int = 100_000
    subfolders: int = 1_000
    run: int = 10_000_000

    def holding(self, id_value: int) -> int | None:
        """Return the partition number for an id, or None if it is out of range."""
        return (
            (id_value - self.start) // self.width
            if self.start <= id_value < self.end
            else None
        )

    def sql(self, id_column: str) -> str:
        """Return a SQL expression for each row's partition number."""
        in_range = f"{id_column} >= {self.start} AND {id_column} < {self.end}"
        return f"CASE WHEN {in_range} THEN ({id_column} - {self.start}) DIV {self.width} END"

    def column(self, id_column: str) -> Column:
        """Return each row's partition number."""
        return F.expr(self.sql(id_column))

    def subfolder(self, id_column: str) -> Column:
        """Return each row's subfolder, which is always 0 outside the null partition."""
        subfolder_index = F.expr(
            f"pmod({id_column}, {self.run * self.subfolders}) DIV {self.run}"
        )
        return F.when(self.column(id_column).isNull(), subfolder_index).otherwise(0)

    def cell(self, id_column: str) -> Column:
        """Return each row's (partition, subfolder) pair as a struct."""
        return F.struct(self.column(id_column), self.subfolder(id_column))

    def cell_holding(self, id_value: int) -> Cell:
        """Return the (partition, subfolder) pair for an id."""
        partition = self.holding(id_value)
        return partition, (
            id_value // self.run % self.subfolders if partition is None else 0
        )
