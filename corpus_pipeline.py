"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the previous stage's output and processes the full text of each document. The
filter stages preserve all input columns, regardless of their names; the final stage returns the
sequence segments with their token IDs.

The first stage drops null and empty texts, and the second deduplicates repeated rows. Rows with a
null or duplicate ID are evaluated on their own text, and null IDs rank last in tie-breaks. Every
stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.corpus import read_table
from basketry.llm.decontamination import drop_contaminated
from basketry.llm.exact_dedup import drop_exact_duplicates
from basketry.llm.jaccard_join import drop_near_duplicates
from basketry.llm.language_id import fit_language_identifier, keep_identified
from basketry.llm.packing import pack_in_hilbert_order
from basketry.llm.queries import PACKING_END_ID
from basketry.llm.tokenizing import Encoder
from basketry.sources.scratch import replace_materialized


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in ``lang``."""
    return keep_identified(docs, fit_language_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the highest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of full-length sequences, keeping similar ones adjacent."""
    return pack_in_hilbert_order(docs, Encoder.from_file(spark, PACKING_END_ID))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each as temporary Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir), name)
    return docs
