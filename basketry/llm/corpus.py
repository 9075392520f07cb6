"""Document table conventions and helpers shared by all operators.

Operators read only ``doc_id`` and ``text`` unless documented otherwise, so other columns may have
any name. Null text is treated as empty. Ids may be null or duplicated: a document is identified by
its *row key*, its id plus a hash of its text, and rows with the same key get the same result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.sources.scratch import materialize

ROW_KEY_SCHEMA = "row struct<doc_id: bigint, text_hash: bigint>"
# Each additional bucket grows the sample by about 2%, regardless of corpus size.
SAMPLING_BUCKETS_PER_DOUBLING = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a snapshot directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def raw_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(raw_text()).alias("text")


def row_key() -> Column:
    return F.struct(doc_id(), F.xxhash64(raw_text()).alias("text_hash")).alias("row")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string maps to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose row key is in the ``row`` column of ``excluded``; keep all columns."""
    keys = excluded.select("row")
    return docs.join(keys, row_key() == keys["row"], "left_anti")


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return ``kept`` documents deduplicated by row key, given one flag per input row."""
    counts = keep_flags.groupBy("row", "kept").count()
    dropped_or_duplicated = materialize(
        counts.filter("NOT kept OR count > 1"), "dropped"
    )
    duplicate_keys = dropped_or_duplicated.filter("kept").select("row")
    if duplicate_keys.isEmpty():
        return exclude_documents(docs, dropped_or_duplicated)
    duplicate_docs = docs.join(
        duplicate_keys, row_key() == duplicate_keys["row"], "left_semi"
    )
    docs_by_key = duplicate_docs.select(
        row_key(), F.struct("*").alias("document")
    ).groupBy("row")
    deduplicated = docs_by_key.agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    return exclude_documents(docs, dropped_or_duplicated).union(
        deduplicated.select("document.*")
    )


def sample_within_byte_limit(examples: DataFrame, max_bytes: int) -> pa.Table:
    """Sample distinct, untruncated ``label`` and ``text`` rows, up to ``max_bytes`` of total text.

    The byte budget is split evenly across labels. Sampling is based on the text hash, so the
    sample and its order do not depend on the partitioning.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64("text"), 2) + 1
    bucket = F.floor(F.log2(sample_hash) * SAMPLING_BUCKETS_PER_DOUBLING)
    bucketed = examples.filter("label IS NOT NULL").withColumns(
        {"draw": sample_hash, "lot": bucket}
    )
    sizes = bucketed.select(
        "label", "lot", "draw", F.octet_length("text").alias("bytes")
    ).distinct()
    sizes = materialize(sizes, "sample_sizes")
    label_budget = max_bytes // max(1, sizes.select("label").distinct().count())

    bucket_sizes = (
        sizes.filter(F.col("bytes") <= label_budget)
        .groupBy("label", "lot")
        .sum("bytes")
    )
    cumulative_bytes = F.sum("sum(bytes)").over(
        Window.partitionBy("label").orderBy("lot")
    )
    within_budget = bucket_sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= label_budget
    )
    cutoffs = materialize(
        within_budget.groupBy("label").agg(F.max("lot").alias("last")), "lots"
    )
    selected = bucketed.join(cutoffs, "label").filter(
        f"lot <= last AND octet_length(text) <= {label_budget}"
    )
    sample = selected.select("draw", "label", "text").distinct().toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).drop_columns(
        "draw"
    )
