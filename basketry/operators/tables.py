"""Small relational building blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_deltas(
    deltas: Iterable[DataFrame], key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Sum signed deltas by key, dropping keys whose sums are all 0."""
    sums = (
        union_all(deltas)
        .groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in value_cols))


def top_per_group(
    df: DataFrame, key: str, order_by: list[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``rank``.

    Spark applies the limit in every task before the shuffle, so large groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def size_histogram(groups: DataFrame, size_col: str, *measures: Column) -> DataFrame:
    """Count ``groups`` by size, adding the cumulative ``groups_up_to`` and total ``all_groups``.

    Groups totaling n rows have fewer than sqrt(2n) distinct sizes, about a million for a trillion
    rows, so a single-partition window is safe.
    """
    counts = groups.groupBy(size_col).agg(F.count("*").alias("groups"), *measures)
    window = Window.orderBy(size_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "groups_up_to": F.sum("groups").over(window),
            "all_groups": F.sum("groups").over(full_window),
        }
    )


def get_distinct_partitions(df: DataFrame, partition_expr: Column | str) -> list:
    """Collect the distinct values of a partitioning expression, such as an id range or a day."""
    return [value for (value,) in df.select(partition_expr).distinct().collect()]


def iter_batches(df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield rows in lists of at most ``batch_size``, fetching one partition at a time."""
    row_iter = df.toLocalIterator()
    while batch := list(islice(row_iter, batch_size)):
        yield batch
