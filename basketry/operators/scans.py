"""Running totals and lag/lead values over ordered groups of any size.

A window function sorts each group in a single task, which works well for small groups but fails for
one that holds a third of the table. :func:`window_scan` (small groups) and :func:`block_scan` (large
groups) return the same result, and :func:`scan_per_group` routes each group by its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.skew import apply_by_group_size
from basketry.session import get_group_limit
from basketry.sources.scratch import materialize

Values = Mapping[str, Column]


@dataclass(frozen=True)
class Scan:
    """Window columns to add to rows partitioned by ``keys`` and sorted by ``order``.

    Each mapping goes from an output column name to its input expression: ``running`` is a
    cumulative sum including the current row, ``total`` and ``lowest`` are the group's sum and
    minimum, and ``previous`` and ``following`` are lag and lead. Summed values must not be null,
    and only exact duplicates may tie in the sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    running: Values = field(default_factory=dict)
    total: Values = field(default_factory=dict)
    lowest: Values = field(default_factory=dict)
    previous: Values = field(default_factory=dict)
    following: Values = field(default_factory=dict)


Scanner = Callable[[DataFrame, Scan], DataFrame]


def scan_per_group(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, Scanner], DataFrame],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``transform`` with a scanner chosen per group by :func:`apply_by_group_size`.

    It must process each ``key`` value independently and give the same result on deduplicated input.
    """
    return apply_by_group_size(
        rows,
        key,
        lambda regular_df: transform(regular_df, window_scan),
        lambda skewed_df: transform(skewed_df.distinct(), block_scan),
        sized_like,
    )


def choose_global_scanner(rows: DataFrame) -> Scanner:
    """Choose the scanner for a single-group table with at most as many rows as ``rows``."""
    return (
        window_scan
        if rows.count() <= get_group_limit(rows.sparkSession)
        else block_scan
    )


def window_scan(rows: DataFrame, scan: Scan) -> DataFrame:
    """Scan with window functions; each group must fit in a single task."""
    window = Window.partitionBy(*scan.keys).orderBy(*scan.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            name: F.sum(value).over(running_window)
            for name, value in scan.running.items()
        }
        | {name: F.sum(value).over(full_window) for name, value in scan.total.items()}
        | {name: F.min(value).over(full_window) for name, value in scan.lowest.items()}
        | {name: F.lag(value).over(window) for name, value in scan.previous.items()}
        | {name: F.lead(value).over(window) for name, value in scan.following.items()}
    )


def block_scan(rows: DataFrame, scan: Scan) -> DataFrame:
    """Scan groups of any size in range-partitioned blocks, then correct for block boundaries."""
    # Range boundaries come from a sample, so materialize the blocks before reading them twice.
    partitioned = rows.repartitionByRange(*scan.keys, *scan.order)
    blocks = materialize(
        partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )
    block_keys = [*scan.keys, "block"]
    local_scan = Scan(
        block_keys,
        scan.order,
        running=scan.running,
        previous={**scan.previous, "has_previous": F.lit(True)},
        following={**scan.following, "has_following": F.lit(True)},
    )
    scanned = window_scan(blocks, local_scan).join(
        _compute_block_boundaries(blocks, scan), block_keys
    )
    boundary = F.col("seam")
    corrected_columns = (
        {
            name: F.col(name) + F.coalesce(boundary[name], F.lit(0))
            for name in scan.running
        }
        | {name: boundary[name] for name in (*scan.total, *scan.lowest)}
        | {name: F.nvl2("has_previous", name, boundary[name]) for name in scan.previous}
        | {
            name: F.nvl2("has_following", name, boundary[name])
            for name in scan.following
        }
    )
    return scanned.withColumns(corrected_columns).select(
        *rows.columns, *corrected_columns
    )


def _compute_block_boundaries(blocks: DataFrame, scan: Scan) -> DataFrame:
    """Compute the values each block needs from its group's other blocks (at most one per task)."""
    sort_key = F.struct(*scan.order)
    summaries = blocks.groupBy(*scan.keys, "block").agg(
        *(
            F.sum(value).alias(name)
            for name, value in {**scan.running, **scan.total}.items()
        ),
        *(F.min(value).alias(name) for name, value in scan.lowest.items()),
        *(
            F.max_by(value, sort_key).alias(name)
            for name, value in scan.previous.items()
        ),
        *(
            F.min_by(value, sort_key).alias(name)
            for name, value in scan.following.items()
        ),
    )
    window = Window.partitionBy(*scan.keys).orderBy("block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in scan.running),
        *(F.sum(name).over(full_window).alias(name) for name in scan.total),
        *(F.min(name).over(full_window).alias(name) for name in scan.lowest),
        *(F.lag(name).over(window).alias(name) for name in scan.previous),
        *(F.lead(name).over(window).alias(name) for name in scan.following),
    )
    return summaries.select(*scan.keys, "block", boundary.alias("seam"))
