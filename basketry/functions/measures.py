"""Shared measure definitions that keep reports consistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_percentage(fraction: Column) -> Column:
    """Convert a fraction to a percentage with two decimals, rounding half away from zero."""
    return F.round(fraction * 100, 2)


def line_totals() -> list[Column]:
    """Return the additive aggregates for the reorder rate: ``line_count`` and ``reordered_sum``."""
    return [
        F.count("*").alias("line_count"),
        F.sum(F.col("reordered").cast("double")).alias("reordered_sum"),
    ]


def summed_line_totals() -> list[Column]:
    """Return aggregates that roll up :func:`line_totals` to a coarser grain."""
    return [
        total("line_count").alias("line_count"),
        F.sum("reordered_sum").alias("reordered_sum"),
    ]


def reorder_rate() -> Column:
    """Return the mean reordered flag from :func:`line_totals`, or null if there are no lines."""
    return F.try_divide("reordered_sum", "line_count")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def share_of_total(df: DataFrame, column: str) -> Column:
    """Return each row's fraction of the column total in ``df``, or null if the total is 0."""
    return F.try_divide(column, df.agg(F.sum(column)).scalar())


def valid_gap_days() -> Column:
    """Return ``days_since_prior_order`` if it is finite and non-negative, otherwise null."""
    gap = F.col("days_since_prior_order")
    # Spark sorts NaN above infinity, so the upper bound rules out both.
    return F.when((gap >= 0) & (gap < float("inf")), gap)
