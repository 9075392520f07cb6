"""Bitset encoding for sets of a few small ids, such as the departments of an order.

A bitset union is a fixed-width aggregate that combines map-side, whereas one row per member would
multiply the shuffle size. A set is stored as one row of ``bits`` for each ``word`` of 32
consecutive ids that it uses, so any id is supported and small ids need only one row. Null is a
valid member, stored in a reserved bit of word 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_BIT = 32


def build_bitsets(df: DataFrame, key: str, member_col: str) -> DataFrame:
    """Build a bitset of the ``member_col`` values for each ``key``."""
    singletons = df.selectExpr(
        key,
        f"coalesce({member_col} >> 5, 0) AS word",
        f"1L << int(coalesce({member_col} & 31, {NULL_BIT})) AS bits",
    )
    return union_bitsets(singletons, key)


def union_bitsets(bitsets: DataFrame, key: str) -> DataFrame:
    """Return the union of the bitsets for each ``key``."""
    return bitsets.groupBy(key, "word").agg(F.bit_or("bits").alias("bits"))


def members(bitsets: DataFrame, member_col: str) -> DataFrame:
    """Explode each bitset into one row per member, with the value in ``member_col``."""
    bit = F.col("bit")
    exploded = bitsets.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(NULL_BIT)))
    )
    exploded = exploded.filter(F.bit_get("bits", bit) == 1)
    value = F.when(bit != NULL_BIT, F.shiftleft("word", 5) + bit)
    return exploded.withColumn(member_col, value).drop("word", "bits", "bit")
