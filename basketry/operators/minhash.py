"""Set similarity search using MinHash LSH to avoid an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.pairs import TILE_SIZE
from basketry.operators.skew import apply_by_group_size
from basketry.operators.tables import union_all
from basketry.session import get_shuffle_partitions
from basketry.sources.scratch import materialize, replace_materialized

BAND_WIDTH = 4
FULL_BUCKET = 32
# Number of 64-bit words in the bitmap signature that a set's members are hashed into.
BITMAP_WORDS = 4


def find_similar_sets(
    sets: DataFrame, min_jaccard: float, miss_rate: float = 0.02
) -> DataFrame:
    """Find ``id`` pairs ``a`` < ``b`` whose non-empty ``members`` meet the Jaccard threshold.

    MinHash bands generate candidate pairs and each is verified, so ``shared`` and ``jaccard`` are
    exact. A pair at the threshold is missed with probability ``miss_rate``, more similar pairs far
    less often. Identical sets would collide in every band, so they are deduplicated before the
    search and expanded afterwards.
    """
    sets = materialize(sets.withColumn("members", F.sort_array("members")), "sets")
    distinct_sets = sets.groupBy("members").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct_sets = materialize(distinct_sets, "distinct_sets")
    pairs = (
        _generate_candidate_pairs(distinct_sets, min_jaccard, miss_rate)
        .join(distinct_sets.selectExpr("id AS a", "members AS of_a"), "a")
        .join(distinct_sets.selectExpr("id AS b", "members AS of_b"), "b")
        .withColumn("shared", F.size(F.array_intersect("of_a", "of_b")).cast("bigint"))
        .selectExpr(
            "a", "b", "shared", "shared / (size(of_a) + size(of_b) - shared) AS jaccard"
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
    duplicated_sets = distinct_sets.filter(F.col("copies") > 1)
    return (
        pairs
        if duplicated_sets.isEmpty()
        else _expand_duplicate_pairs(pairs, duplicated_sets, sets)
    )


def choose_lsh_params(min_jaccard: float, miss_rate: float) -> tuple[int, int]:
    """Return the number of bands and the fan-out for splitting an oversized bucket.

    A similar pair collides in 1.5 branches of a split on average. As a supercritical branching
    process, it is likely to survive any number of splits; the bands cover the remaining risk.
    """
    if min_jaccard >= 1:
        return 1, 1
    fanout = math.ceil(1.5 / min_jaccard)
    separation_prob = 0.0
    for _ in range(100):
        separation_prob = (1 - min_jaccard * (1 - separation_prob)) ** fanout
    recall_per_band = min_jaccard**BAND_WIDTH * (1 - separation_prob)
    return math.ceil(math.log(miss_rate) / math.log(1 - recall_per_band)), fanout


def _generate_candidate_pairs(
    sets: DataFrame, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Return pairs that share a bucket, pruning those ruled out by their bitmap signatures.

    A bit set in only one signature implies a member of only one set, so no similar pair is pruned.
    Random collisions, which grow faster than the set count, are dropped in the task that finds them.
    """
    buckets = _find_shared_buckets(sets, *choose_lsh_params(min_jaccard, miss_rate))
    entries = buckets.join(sets.select("id", _bitmap_signature().alias("entry")), "id")
    hamming_distance = sum(
        F.expr(f"bit_count(a.bits{n} ^ b.bits{n})") for n in range(BITMAP_WORDS)
    )
    min_symmetric_diff = F.greatest(hamming_distance, F.expr("abs(a.size - b.size)"))
    total_size = F.expr("a.size + b.size")
    return (
        _candidate_pairs(entries)
        .filter(
            (total_size - min_symmetric_diff) / (total_size + min_symmetric_diff)
            >= min_jaccard
        )
        .select(
            F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")
        )
        .distinct()
    )


def _bitmap_signature() -> Column:
    """Build a struct of a set's ``id``, ``size`` and bitmap words, hashing each member to one bit."""
    word_index = f"pmod(hash(member) >> 6, {BITMAP_WORDS})"
    bit_mask = "1L << (hash(member) & 63)"
    word_exprs = [
        f"aggregate(members, 0L, (bits, member) -> bits | if({word_index} = {n}, {bit_mask}, 0L)) AS bits{n}"
        for n in range(BITMAP_WORDS)
    ]
    return F.struct("id", F.size("members").alias("size"), *map(F.expr, word_exprs))


def _find_shared_buckets(sets: DataFrame, num_bands: int, fanout: int) -> DataFrame:
    """Return one row per set ``id`` and shared ``bucket``, with that bucket's ``count``.

    Oversized buckets are repeatedly split by an additional MinHash as long as that reduces their
    pair count. Splitting stops helping when the sets in a bucket are actually similar.
    """
    sets = sets.select("id", "members")
    entries = sets.select(
        "id",
        F.explode(_band_keys(F.col("members"), BAND_WIDTH, num_bands)).alias("bucket"),
        F.lit(math.inf).alias("before"),
    )
    should_split = F.expr(f"count > {FULL_BUCKET} AND count * sqrt({fanout}) < before")
    final_buckets = []
    while True:
        entries = materialize(entries, "buckets")
        shared = replace_materialized(
            entries, _with_bucket_counts(entries).filter("count > 1"), "shared_buckets"
        )
        final_buckets.append(shared.filter(~should_split))
        if shared.filter(should_split).isEmpty():
            return union_all(final_buckets)
        bucket_list = F.collect_list(F.struct("bucket", "count")).alias("buckets")
        buckets_per_set = shared.filter(should_split).groupBy("id").agg(bucket_list)
        # Only these sets can appear in oversized buckets in later iterations.
        sets = replace_materialized(
            sets, sets.drop("buckets").join(buckets_per_set, "id"), "sets_to_split"
        )
        oversized = sets.select("id", "members", F.inline("buckets"))
        minhash_sql = (
            "array_min(transform(members, member -> xxhash64(bucket, way, member)))"
        )
        entries = oversized.withColumn(
            "way", F.explode(F.lit(list(range(fanout))))
        ).selectExpr("id", f"{minhash_sql} AS bucket", "double(count) AS before")


def _with_bucket_counts(entries: DataFrame) -> DataFrame:
    """Add the ``count`` of each entry's bucket, using one shuffle unless the bucket is skewed."""
    return apply_by_group_size(
        entries,
        "bucket",
        lambda unskewed: unskewed.withColumn(
            "count", F.count("*").over(Window.partitionBy("bucket"))
        ),
        lambda skewed: skewed.join(
            materialize(skewed.groupBy("bucket").count(), "sizes"), "bucket"
        ),
    )


def _expand_duplicate_pairs(
    pairs: DataFrame, duplicated_sets: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand pairs of deduplicated sets to all their ids, adding the pairs among identical sets."""
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("copies") / TILE_SIZE))
    id_groups = (
        sets.join(duplicated_sets.withColumnRenamed("id", "original"), "members")
        .groupBy("original", salt)
        .agg(F.collect_list("id").alias("ids"))
    )
    id_groups = materialize(id_groups.select("original", "ids"), "copies")
    return (
        pairs.union(duplicated_sets.selectExpr("id", "id", "size(members)", "1D"))
        .join(id_groups.toDF("a", "ids_a"), "a", "left")
        .join(id_groups.toDF("b", "ids_b"), "b", "left")
        .repartition(
            get_shuffle_partitions(sets.sparkSession), "a", "b", "ids_a", "ids_b"
        )
        .withColumn("one", F.explode(F.coalesce("ids_a", F.array("a"))))
        .withColumn("other", F.explode(F.coalesce("ids_b", F.array("b"))))
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "shared", "jaccard"
        )
    )


def _band_keys(members: Column, band_width: int, num_bands: int) -> Column:
    shape = (num_bands, band_width, 2)
    coefficients = (
        np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    @F.arrow_udf("array<bigint>")
    def compute_keys(sets: pa.Array) -> pa.Array:
        lengths = sets.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        unique_members, inverse = np.unique(
            sets.flatten().to_numpy().view(np.uint64), return_inverse=True
        )
        keys = np.zeros((len(sets), num_bands), np.uint64)
        for band, band_coefficients in enumerate(coefficients):
            for a, b in band_coefficients:
                mixed = unique_members * a + b
                hashes = (mixed ^ (mixed >> 32)) * b
                keys[:, band] += np.minimum.reduceat(hashes[inverse], starts) * a
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())

    return compute_keys(members)


def _candidate_pairs(entries: DataFrame) -> DataFrame:
    """Generate each unordered pair in a bucket once, tiling large buckets before collecting them."""
    is_small = F.col("count") <= TILE_SIZE
    small_buckets = (
        entries.filter(is_small)
        .groupBy("bucket")
        .agg(F.collect_list("entry").alias("entries"))
    )
    small_bucket_pairs = small_buckets.withColumn("a", F.explode("entries")).withColumn(
        "b", F.explode("entries")
    )
    tiles = (
        entries.filter(~is_small)
        .withColumn("parts", F.ceil(F.col("count") / TILE_SIZE))
        .groupBy(
            "bucket",
            "parts",
            F.pmod(F.xxhash64("entry.id"), F.col("parts")).alias("part"),
        )
        .agg(F.collect_list("entry").alias("entries"))
    )
    left_tiles = tiles.selectExpr(
        "*", "explode(sequence(part, parts - 1)) AS host_part"
    )
    right_tiles = tiles.selectExpr(
        "bucket", "part AS host_part", "entries AS host_entries"
    )
    tiled_pairs = (
        left_tiles.join(right_tiles, ["bucket", "host_part"])
        .repartition(
            get_shuffle_partitions(entries.sparkSession), "bucket", "part", "host_part"
        )
        .withColumn("a", F.explode("entries"))
        .withColumn("b", F.explode("host_entries"))
    )
    large_bucket_pairs = tiled_pairs.filter("part < host_part OR a.id < b.id")
    return (
        small_bucket_pairs.filter("a.id < b.id")
        .select("a", "b")
        .union(large_bucket_pairs.select("a", "b"))
    )
