"""Bloom filter for pre-filtering a large table before a join with too many ids to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.scratch import materialize

# Caps the broadcast size. The false positive rate climbs beyond roughly ten million ids.
WORDS = 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the ids in ``column``; each id sets three bits in one of the ``words``.

    It has no false negatives, even for null, but allows some false positives. Follow it with an
    exact join, which then shuffles only the rows that passed the filter.
    """

    column: str
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> BloomFilter:
        word_index, mask = _hash_to_word_and_mask(column)
        words = rows.groupBy(word_index.alias("sieve_word")).agg(
            F.bit_or(mask).alias("sieve_bits")
        )
        return cls(column, materialize(words, "sieve"))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id may be in the filter."""
        return self._sifted(rows, passing=True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is definitely not in the filter."""
        return self._sifted(rows, passing=False)

    def _sifted(self, rows: DataFrame, passing: bool) -> DataFrame:
        word_index, mask = _hash_to_word_and_mask(self.column)
        joined = rows.join(
            F.broadcast(self.words), word_index == F.col("sieve_word"), "left"
        )
        might_contain = F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(might_contain if passing else ~might_contain).select(
            rows.columns
        )


def _hash_to_word_and_mask(column: str) -> tuple[Column, Column]:
    hash_sql = f"xxhash64(bigint({column}))"
    mask_sql = " | ".join(
        f"(1L << int(({hash_sql} >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    return F.expr(f"pmod({hash_sql}, {WORDS})"), F.expr(mask_sql)
