"""Point lookups of orders by user and lines by order, using id ranges for partition pruning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.scans import Scan, Scanner, scan_per_group
from basketry.schemas import FACT_LINE, FACT_ORDER, Fact
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, read_fact


def get_orders_for_users(warehouse: Warehouse, user_ids: Iterable[int]) -> DataFrame:
    """Return the users' order rows, each with its ``position`` in the user's history."""
    return _lookup_with_position(
        warehouse, FACT_ORDER, user_ids, ["order_number", "order_id"]
    )


def get_lines_for_orders(warehouse: Warehouse, order_ids: Iterable[int]) -> DataFrame:
    """Return the orders' lines, each with its ``position`` in the cart."""
    return _lookup_with_position(
        warehouse, FACT_LINE, order_ids, ["add_to_cart_order", "product_id"]
    )


def read_rows_by_ids(warehouse: Warehouse, fact: Fact, ids: Iterable[int]) -> DataFrame:
    """Read the fact rows with the given range ids, scanning only cells that can contain them."""
    unique_ids = sorted(set(ids))
    fact_df = read_fact(
        warehouse.latest(), fact, {fact.ranges.cell_holding(id_) for id_ in unique_ids}
    )
    # A SQL string reaches Spark in a single Py4J call; ``isin`` would make one call per id.
    in_list = ", ".join(f"{id_:d}L" for id_ in unique_ids) or "NULL"
    return fact_df.filter(f"{fact.range_id} IN ({in_list})")


def _lookup_with_position(
    warehouse: Warehouse, fact: Fact, ids: Iterable[int], sort_cols: list[str]
) -> DataFrame:
    """Look up rows by id and add ``position``, their dense rank by ``sort_cols`` within each id."""
    matched_df = read_rows_by_ids(warehouse, fact, ids)
    join_keys = [fact.range_id, *sort_cols]

    def assign_positions(df: DataFrame, scanner: Scanner) -> DataFrame:
        position_scan = Scan([fact.range_id], sort_cols, running={"position": F.lit(1)})
        return scanner(df.select(join_keys).distinct(), position_scan)

    positions_df = materialize(
        scan_per_group(matched_df, fact.range_id, assign_positions), "positions"
    )
    return matched_df.join(positions_df, join_keys).select(
        *fact.schema.names, "position"
    )
