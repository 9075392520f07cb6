"""Storage-independent access to the star schema for analytics jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame


class StarSchema:
    """Two fact tables and three dimension tables, loaded lazily by name.

    Required fact columns are always populated. There are no other guarantees: rows and keys may be
    duplicated, and referential integrity is not enforced.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = load_table

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("fact_order")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("fact_order_product")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @cached_property
    def aisles(self) -> DataFrame:
        return self.table("dim_aisle")

    @cached_property
    def departments(self) -> DataFrame:
        return self.table("dim_department")
