"""Base transformations of the order history into baskets, purchases and carts.

A basket holds an order's distinct products. Its size is therefore bounded by the product catalog
rather than by the number of order lines, and duplicates are removed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import valid_gap_days
from basketry.operators.scans import Scan, Scanner, scan_per_group
from basketry.operators.skew import find_skewed_keys, salted_join


def build_baskets(lines: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per ``order_id`` with its distinct ``products`` and any extra aggregates."""
    return lines.groupBy("order_id").agg(
        F.collect_set("product_id").alias("products"), *measures
    )


def explode_products() -> Column:
    """Explode a basket into one row per ``product_id``."""
    return F.explode("products").alias("product_id")


def orders_per_product(order_baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each ``product_id``, as ``orders``."""
    items = order_baskets.select(explode_products())
    return items.groupBy("product_id").agg(F.count("*").alias("orders"))


def with_users(
    per_order: DataFrame,
    orders: DataFrame,
    *measures: Column,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join order-level rows to each distinct user of that order.

    ``measures`` aggregate ``orders`` per user and order, with the ``by`` columns as additional
    grouping keys. With ``how="left"``, orders that have no match in ``per_order`` are kept.
    """
    keys = ["order_id", "user_id", *by]
    skewed_keys = find_skewed_keys(orders, "order_id")
    if not skewed_keys:
        # Repartition once so that the aggregation and the join share a shuffle.
        orders = orders.repartition("order_id")
    order_users = (
        orders.groupBy(keys).agg(*measures)
        if measures
        else orders.select(keys).distinct()
    )
    return salted_join(order_users, per_order, "order_id", skewed_keys, how)


def purchases(orders: DataFrame, lines: DataFrame, *measures: Column) -> DataFrame:
    """Return distinct ``order_id``, ``user_id`` and ``product_id`` rows, with order measures."""
    user_baskets = with_users(build_baskets(lines), orders, *measures)
    return user_baskets.select("*", explode_products()).drop("products")


def build_basket_sequences(
    orders: DataFrame,
    lines: DataFrame,
    transform: Callable[[DataFrame, Scanner], DataFrame] = lambda sequence, _: sequence,
) -> DataFrame:
    """Sequence each user's baskets chronologically, skipping orders without lines.

    Adds the 1-based ``position``, the user's ``basket_count``, ``previous_order_id`` and
    ``previous_products``. Supports histories of any length. ``transform`` can apply further
    per-user processing.
    """
    user_baskets = with_users(
        build_baskets(lines), orders, F.min("order_number").alias("order_number")
    )
    sequence_scan = Scan(
        ["user_id"],
        ["order_number", "order_id"],
        running={"position": F.lit(1)},
        total={"basket_count": F.lit(1)},
        previous={
            "previous_order_id": F.col("order_id"),
            "previous_products": F.col("products"),
        },
    )

    def scan_and_transform(df: DataFrame, scanner: Scanner) -> DataFrame:
        return transform(scanner(df, sequence_scan), scanner)

    return scan_per_group(
        user_baskets, "user_id", scan_and_transform, sized_like=orders
    )


def order_timing() -> list[Column]:
    """Return the ``order_number`` and ``gap_days`` aggregates for rows grouped by user and order."""
    return [
        F.min("order_number").alias("order_number"),
        F.max(valid_gap_days()).alias("gap_days"),
    ]


def with_order_timeline(timed_orders: DataFrame, scanner: Scanner) -> DataFrame:
    """Add ``position`` and ``days_since_first`` to distinct orders with :func:`order_timing` columns.

    The gap on a user's first known order is ignored because it refers to an order not in the data.
    """
    keys = ["user_id"]
    order_by = ["order_number", "order_id"]
    numbered = scanner(
        timed_orders, Scan(keys, order_by, running={"position": F.lit(1)})
    )
    gap_days = F.coalesce(F.when(F.col("position") > 1, F.col("gap_days")), F.lit(0.0))
    return scanner(
        numbered, Scan(keys, order_by, running={"days_since_first": gap_days})
    )


def count_cart_transitions(lines: DataFrame, column: str) -> DataFrame:
    """Count in-cart transitions from each ``source`` value of a product column to each ``target``.

    A cart is an order's distinct (position, product) pairs, sorted by both. ``moves`` counts the
    transitions between consecutive entries.
    """
    entries = lines.selectExpr(
        "order_id", "add_to_cart_order AS place", "product_id", f"{column} AS target"
    )
    lag_sources = {
        "source": "target",
        "place_before": "place",
        "product_before": "product_id",
    }
    lag_cols = {alias: F.col(name) for alias, name in lag_sources.items()}
    cart_scan = Scan(["order_id"], ["place", "product_id"], previous=lag_cols)
    lagged = scan_per_group(
        entries, "order_id", lambda df, scanner: scanner(df, cart_scan)
    )
    transitions = lagged.filter("place != place_before OR product_id != product_before")
    return transitions.groupBy("source", "target").agg(F.count("*").alias("moves"))


def get_primary_aisles(products: DataFrame) -> DataFrame:
    """Return the lowest ``aisle_id`` for each product that has an aisle."""
    products_with_aisle = products.dropna(subset=["product_id", "aisle_id"])
    return products_with_aisle.groupBy("product_id").agg(
        F.min("aisle_id").alias("aisle_id")
    )
