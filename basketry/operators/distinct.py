"""Exact distinct row counts without a full-table shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import total
from basketry.operators.sieve import BloomFilter
from basketry.sources.scratch import discard, materialize


class RowCounts(NamedTuple):
    """Counts of all rows, distinct rows (nulls compare equal) and distinct non-null ids."""

    rows: int
    distinct_rows: int
    ids: int


def compute_row_counts(df: DataFrame, key: str, sequence_col: str) -> RowCounts:
    """Compute row counts where ``sequence_col``, such as a cart position, is mostly unique per id.

    Each row sets the bit for its sequence number in a per-id bitmask, which combines map-side. An
    id with as many set bits as rows has no duplicates, so only the other ids need deduplication.
    """
    bit_count = F.expr(
        f"bit_count(bit_or(1L << int(coalesce({sequence_col}, 0) & 63))) AS marks"
    )
    per_id = df.groupBy(F.col(key).alias("id")).agg(
        F.count("*").alias("size"), bit_count
    )
    may_have_duplicates = F.col("marks") < F.col("size")
    group_cols = [
        may_have_duplicates.alias("in_doubt"),
        F.when(may_have_duplicates, F.col("id")).alias("doubtful_id"),
    ]
    counts = per_id.groupBy(group_cols).agg(
        F.sum("size").alias("size"), F.count("id").alias("ids")
    )
    counts = materialize(counts, "row_tallies")
    known_distinct = F.when(~F.col("in_doubt"), F.col("size"))
    row_count, distinct_count, id_count = counts.agg(
        total("size"), total(known_distinct), total("ids")
    ).first()
    if distinct_count < row_count:
        candidate_ids = counts.filter("in_doubt").select("doubtful_id")
        prefiltered = BloomFilter.of(candidate_ids.toDF(key), key).passing(df)
        candidate_rows = prefiltered.join(
            candidate_ids, F.col(key).eqNullSafe(F.col("doubtful_id")), "left_semi"
        )
        distinct_count += candidate_rows.distinct().count()
    discard(counts)
    return RowCounts(row_count, distinct_count, id_count)
