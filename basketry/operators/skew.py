"""Detection and handling of skewed keys, which have too many rows for a single task.

A guest account or placeholder id can account for much of a table. Skewed keys are detected from a
small sample. The sample only selects the plan; results are always computed from all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import get_group_limit
from basketry.sources.scratch import materialize

# Expected sample count for a key at the limit; high enough not to miss a key at twice the limit.
SAMPLES_AT_LIMIT = 200
MAX_SKEWED_KEYS = 1_000
# Several salt buckets may hash to the same partition, so each is sized well below the limit.
SALT_BUCKETS_AT_LIMIT = 4

Plan = Callable[[DataFrame], DataFrame]


def find_skewed_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Return the most skewed values of a non-null key, mapped to their number of salt buckets."""
    limit = get_group_limit(df.sparkSession)
    fraction = min(1.0, SAMPLES_AT_LIMIT / limit)
    threshold = fraction * limit
    counts = df.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
    largest = (
        counts.filter(f"count > {threshold}")
        .orderBy(F.desc("count"))
        .take(MAX_SKEWED_KEYS)
    )
    return {
        value: math.ceil(SALT_BUCKETS_AT_LIMIT * count / threshold)
        for value, count in largest
    }


def apply_by_group_size(
    df: DataFrame,
    key: str,
    regular_plan: Plan,
    skewed_plan: Plan,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Route each key's rows to one of two equivalent plans, based on group size.

    If ``df`` is expensive to compute, pass a plain table with similar group sizes as ``sized_like``.
    That table is sampled instead, and ``df`` is computed once for both plans.
    """
    skewed_keys = find_skewed_keys(df if sized_like is None else sized_like, key)
    if not skewed_keys:
        return regular_plan(df)
    if len(skewed_keys) == MAX_SKEWED_KEYS:
        return skewed_plan(df)
    if sized_like is not None:
        df = materialize(df, "before_split")
    is_skewed = F.col(key).isin(list(skewed_keys))
    return regular_plan(df.filter(~is_skewed)).unionByName(
        skewed_plan(df.filter(is_skewed))
    )


def apply_with_single_shuffle(df: DataFrame, key: str, plan: Plan) -> DataFrame:
    """Repartition by ``key`` once, then run a plan whose groupings all include ``key``.

    Skewed keys skip the repartition; they are partially aggregated and shuffled for each grouping.
    """
    return apply_by_group_size(
        df, key, lambda regular_df: plan(regular_df.repartition(key)), plan
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    skewed_keys: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the skewed keys of ``left`` (see :func:`find_skewed_keys`).

    Spark cannot split a skewed join by itself when one side is an aggregate on the join key. With
    too many skewed keys to list, both sides are materialized first so Spark can split them all.
    """
    if not skewed_keys:
        return left.join(right, key, how)
    if len(skewed_keys) == MAX_SKEWED_KEYS:
        return materialize(left, "many").join(
            materialize(right, "few").hint("merge"), key, how
        )
    cases = " ".join(
        f"WHEN {value}L THEN {num_buckets}"
        for value, num_buckets in skewed_keys.items()
    )
    num_buckets = F.when(
        F.col(key).isin(list(skewed_keys)), F.expr(f"CASE {key} {cases} END")
    ).otherwise(1)
    salted = left.withColumn("salt", F.pmod(F.hash(*left.columns), num_buckets))
    replicated = right.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Broadcasting ``left`` would leave all replicas of a key, and so all its work, in one task.
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop("salt")
