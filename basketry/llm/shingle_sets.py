"""Represent documents as sets of shingles (word n-grams), reduced to the shingles they share.

Documents with identical sets have the same ``set_id``, a hash of the set. A shingle unique to one
set contributes only to that set's size. Shingles that occur in exactly the same sets (their
``holders``), such as those of a duplicated passage, are merged into one *bundle* whose ``weight``
is the shingle count. Intersection sizes remain exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import (
    chunks,
    get_parent_indices,
    ranges,
    sum_sequences,
    to_lists,
)
from basketry.llm.corpus import ROW_KEY_SCHEMA, row_key, valid_utf8_text
from basketry.llm.words import hash_runs, mix64, split_words
from basketry.session import get_group_limit, get_shuffle_partitions
from basketry.sources.scratch import materialize

# A shard with this many shingles uses about 100 MB during comparison.
SHINGLES_PER_SHARD = 2_000_000
# Limit on hot shingles sent to each task (16 MB). Any other has under a millionth of occurrences.
MAX_HOT_SHINGLES = 1_000_000
# Expected count, in the hot shingle sample, of a shingle whose frequency equals the group limit.
HOT_SHINGLE_SAMPLE_COUNT = 100
BUNDLE_SCHEMA = "bundle bigint, holders bigint, weight bigint"


class ShingleSets(NamedTuple):
    """The distinct shingle ``hashes`` of each text, their ``bounds``, and the set ``ids``."""

    hashes: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray


def build_shingle_sets(texts: pa.Array, words_per_shingle: int) -> ShingleSets:
    """Build each text's shingle set. Short texts yield one shingle, or none if they have no words."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, words_per_shingle)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    text_idx = get_parent_indices(counts)
    hashes = hash_runs(words.hashes, starts, starts + widths[text_idx])
    is_first = ~pd.Index(hashes + text_idx).duplicated()
    hashes = hashes[is_first]
    bounds = text_idx[is_first].searchsorted(np.arange(len(texts) + 1))
    return ShingleSets(hashes, bounds, mix64(sum_sequences(hashes, bounds)))


def build_members_and_bundles(
    docs: DataFrame, words_per_shingle: int
) -> tuple[DataFrame, DataFrame]:
    """Return the set memberships (``row``, ``set_id``, ``size``) and the bundles of each set."""
    texts = docs.select(row_key(), valid_utf8_text())
    hot_shingles = _find_hot_shingles(texts, words_per_shingle)
    members = materialize(
        _build_members(texts, words_per_shingle, hot_shingles), "set_members"
    )
    n_shingles = members.agg(F.sum("size")).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), n_shingles // SHINGLES_PER_SHARD
    )

    postings = _build_postings(texts, words_per_shingle, hot_shingles, n_shards)
    by_shard = postings.repartitionById(n_shards, "shard").groupBy("shard")
    shard_bundles = by_shard.applyInArrow(
        _bundle_shard, f"set_id bigint, {BUNDLE_SCHEMA}"
    )
    hot_bundles = members.select("set_id", F.inline("popular")).distinct()
    by_set = (
        shard_bundles.union(hot_bundles)
        .repartition("set_id")
        .groupBy("set_id", "bundle", "holders")
    )
    return members.drop("popular"), by_set.agg(F.sum("weight").alias("weight"))


def _find_hot_shingles(texts: DataFrame, words_per_shingle: int) -> pd.Series:
    """Find shingles frequent enough to skew a shard, with their estimated document frequencies.

    Each hot shingle bypasses sharding and becomes its own bundle. Sampling affects only this
    routing, not the results.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = build_shingle_sets(chunk["text"], words_per_shingle)
            yield pa.record_batch({"shingle": sets.hashes})

    limit = get_group_limit(texts.sparkSession)
    fraction = min(1.0, HOT_SHINGLE_SAMPLE_COUNT / limit)
    sample = texts.select("text").sample(fraction=fraction, seed=0)
    counts = (
        sample.mapInArrow(extract_shingles, "shingle bigint").groupBy("shingle").count()
    )
    hot_counts = counts.where(F.col("count") > fraction * limit).orderBy(
        F.desc("count"), "shingle"
    )
    top_shingles = hot_counts.limit(MAX_HOT_SHINGLES).toArrow()
    doc_frequencies = (top_shingles["count"].to_numpy() / fraction).astype(np.int64)
    return pd.Series(doc_frequencies, top_shingles["shingle"].to_numpy())


def _build_members(
    texts: DataFrame, words_per_shingle: int, hot_shingles: pd.Series
) -> DataFrame:
    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = build_shingle_sets(chunk["text"], words_per_shingle)
            lookup_idx = hot_shingles.index.get_indexer(sets.hashes)
            hot_idx = np.flatnonzero(lookup_idx >= 0)
            fields = [
                sets.hashes[hot_idx],
                hot_shingles.to_numpy()[lookup_idx[hot_idx]],
                np.ones_like(hot_idx),
            ]
            bundles = pa.StructArray.from_arrays(
                fields, ["bundle", "holders", "weight"]
            )
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "set_id": sets.ids,
                    "size": np.diff(sets.bounds),
                    "popular": to_lists(bundles, hot_idx.searchsorted(sets.bounds)),
                }
            )

    schema = f"{ROW_KEY_SCHEMA}, set_id bigint, size bigint, popular array<struct<{BUNDLE_SCHEMA}>>"
    return texts.mapInArrow(extract_members, schema)


def _build_postings(
    texts: DataFrame, words_per_shingle: int, hot_shingles: pd.Series, n_shards: int
) -> DataFrame:
    """Build (shingle, set id) postings, packed into one row per input chunk and shard."""

    def extract_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = build_shingle_sets(chunk["text"], words_per_shingle)
            text_idx = get_parent_indices(np.diff(sets.bounds))
            is_duplicate = pd.Index(sets.ids).duplicated()
            posting_idx = np.flatnonzero(
                ~is_duplicate[text_idx]
                & (hot_shingles.index.get_indexer(sets.hashes) < 0)
            )
            shard = (sets.hashes[posting_idx] % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shard, kind="stable")
            posting_idx = posting_idx[order]
            shard = shard[order].astype(np.int32)
            bounds = np.flatnonzero(np.diff(shard, prepend=-1, append=n_shards))
            yield pa.record_batch(
                {
                    "shard": shard[bounds[:-1]],
                    "shingles": to_lists(sets.hashes[posting_idx], bounds),
                    "set_ids": to_lists(sets.ids[text_idx[posting_idx]], bounds),
                }
            )

    schema = "shard int, shingles array<bigint>, set_ids array<bigint>"
    return texts.select("text").mapInArrow(extract_postings, schema)


def _bundle_shard(shard: pa.Table) -> pa.Table:
    """Compute a shard's partial bundle weights per set. A bundle's id is a hash of its set ids."""
    shingles, set_ids = (
        pc.list_flatten(shard[column]) for column in ("shingles", "set_ids")
    )
    hashes = np.concatenate(shingles.chunks)
    hashes.sort()
    is_repeated = pc.is_in(shingles, pa.array(hashes[1:][hashes[1:] == hashes[:-1]]))
    postings = (
        pa.table({"shingle": shingles, "set_id": set_ids})
        .filter(is_repeated)
        .to_pandas()
    )
    postings = postings.drop_duplicates()
    by_shingle = postings.groupby("shingle", sort=False)["set_id"]
    postings = postings.assign(
        bundle=by_shingle.transform("sum"), holders=by_shingle.transform("size")
    )
    weights = (
        postings[postings["holders"] > 1]
        .groupby(["set_id", "bundle", "holders"], sort=False)
        .size()
    )
    return pa.Table.from_pandas(
        weights.reset_index(name="weight"), preserve_index=False
    )
