"""Exact deduplication with Karp-Miller-Rosenberg naming, using only built-in Spark functions.

Texts are split into blocks, which are sorted and assigned integer ids (the ``name`` column) so that
two blocks share an id if and only if they are equal. Adjacent ids are paired and the pairs assigned
ids in the same way, level by level, until each text has a single id. Hashes are only used to
partition the values for sorting, so a collision cannot merge two different texts. The text is
shuffled once; later levels shuffle only a few integers per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.corpus import select_kept_documents, raw_text, row_key
from basketry.operators.tables import union_all
from basketry.session import get_group_limit, get_shuffle_partitions
from basketry.sources.scratch import materialize

BLOCK_BYTES = 2048
# An id stores the bucket number in its high bits and the value's rank in that bucket in its low bits.
RANK_BITS = 31
# Caps the broadcast lookup table of hot blocks at this many times the block size.
MAX_HOT_VALUES = 20_000
# Expected number of occurrences in the sample for a value right at the hot threshold.
HOT_VALUE_SAMPLE_COUNT = 100


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Null text is treated as empty, and a null id ranks below any other. Rows with
    the same id and text all count towards ``group_size`` and get the same result. Empty input
    returns no rows.
    """
    keep_flags = _mark_rows_to_keep(docs, block_bytes)
    return keep_flags.select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep exactly one full row per distinct text; see :func:`find_exact_duplicates`."""
    return select_kept_documents(docs, _mark_rows_to_keep(docs, block_bytes))


def assign_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each distinct ``row`` an ``identity`` shared only by rows with identical text."""
    blocks = _split_into_blocks(docs, block_bytes)
    row_count = docs.count()
    level_results = []
    while row_count or not level_results:
        pairs = materialize(
            _pair_adjacent_ids(_assign_value_ids(blocks, row_count)), "name_pairs"
        )
        identity = F.struct(
            F.lit(len(level_results)).alias("level"), F.col("value.left").alias("name")
        )
        level_results.append(
            pairs.filter("is_whole").select("row", identity.alias("identity"))
        )
        blocks = pairs.filter("NOT is_whole").drop("is_whole")
        row_count = blocks.count()
    return union_all(level_results)


def _mark_rows_to_keep(docs: DataFrame, block_bytes: int) -> DataFrame:
    digests = docs.select(row_key(), F.sha2(raw_text(), 256).alias("text_sha256"))
    members = materialize(
        digests.join(assign_text_identities(docs, block_bytes), "row"), "identities"
    )
    groups = members.groupBy("identity").agg(
        F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Spark only splits a skewed join partition if neither side is an aggregate on the join key.
    joined = members.join(materialize(groups, "copy_groups"), "identity")
    return joined.withColumn("kept", F.col("row.doc_id").eqNullSafe(F.col("keep_id")))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``width`` (``position``, ``value``) blocks; empty text yields one."""
    texts = docs.select(row_key(), raw_text().cast("binary").alias("data"))
    with_width = texts.withColumn(
        "width", F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1))
    )
    exploded = with_width.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    block = F.substring("data", F.col("position") * block_bytes + 1, block_bytes)
    return exploded.select("row", "width", "position", block.alias("value"))


def _assign_value_ids(blocks: DataFrame, min_row_count: int) -> DataFrame:
    """Replace each ``value`` with an id, resolving hot values before the shuffle to avoid skew."""
    with_hot_ids = blocks.join(
        F.broadcast(_assign_hot_value_ids(blocks, min_row_count)), "value", "left"
    )
    needs_id = F.col("name").isNull()
    # Rows with an id can go to any partition, but must go to the same one if recomputed.
    partition_hash = F.when(needs_id, F.xxhash64("value")).otherwise(
        F.xxhash64("row", "position")
    )
    bucket = F.shiftrightunsigned(partition_hash, RANK_BITS + 1)
    bucketed = with_hot_ids.withColumns(
        {"bucket": bucket, "value": F.when(needs_id, F.col("value"))}
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = F.coalesce("name", F.shiftleft("bucket", RANK_BITS) + rank)
    return bucketed.select("row", "width", "position", value_id.alias("name"))


def _assign_hot_value_ids(blocks: DataFrame, min_row_count: int) -> DataFrame:
    """Assign negative ids to values that would cause skew, given a lower bound on the row count."""
    spark = blocks.sparkSession
    rows_per_partition = max(
        HOT_VALUE_SAMPLE_COUNT, min_row_count // get_shuffle_partitions(spark)
    )
    threshold = min(get_group_limit(spark), rows_per_partition)
    fraction = min(1.0, HOT_VALUE_SAMPLE_COUNT / threshold)
    counts = (
        blocks.select("value")
        .sample(fraction=fraction, seed=0)
        .groupBy("value")
        .count()
    )
    hot_values = counts.filter(F.col("count") > fraction * threshold).orderBy(
        F.desc("count"), "value"
    )
    value_id = (-1 - F.monotonically_increasing_id()).alias("name")
    return materialize(
        hot_values.limit(MAX_HOT_VALUES).select("value", value_id), "popular"
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's values; a trailing unpaired id is paired with null."""
    is_left = F.col("position") % 2 == 0
    sides = {"left": is_left, "right": ~is_left}
    pair = F.struct(
        *(
            F.max(F.when(condition, F.col("name"))).alias(side)
            for side, condition in sides.items()
        )
    )
    return block_ids.groupBy(
        "row",
        (F.col("width") == 1).alias("is_whole"),
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(pair.alias("value"))
