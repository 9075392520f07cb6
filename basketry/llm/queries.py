"""Queries that run each corpus operator with default settings on a snapshot's ``documents`` table.

Models are trained on a subset of the documents and the rest are flagged as ``held_out``, so the
results can also be used to evaluate the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import in_fold, read_table
from basketry.llm.decontamination import check_contamination
from basketry.llm.exact_dedup import find_exact_duplicates
from basketry.llm.jaccard_join import find_groups_with_link_counts
from basketry.llm.language_id import fit_language_identifier, identify_languages
from basketry.llm.language_model import fit_language_model, score_documents
from basketry.llm.line_templates import drop_template_lines
from basketry.llm.packing import pack_in_hilbert_order
from basketry.llm.sentence_spans import drop_repeated_spans
from basketry.llm.token_files import read_token_files, write_token_files
from basketry.llm.tokenizing import Encoder
from basketry.llm.toxicity import fit_toxicity_classifier, score_toxicity
from basketry.sources.scratch import new_scratch_folder

PACKING_END_ID = 1
FILE_END_ID = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a recurrent model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(10, 0)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural classifier trained on 80% of the ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_toxicity(docs, fit_toxicity_classifier(docs, train_labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return check_contamination(docs, benchmark)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with context trees trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return drop_template_lines(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return their offsets and checksums."""
    folder = new_scratch_folder(spark, "token_files")
    encoder = Encoder.from_file(spark, FILE_END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), folder, encoder)
    return with_checksums(read_token_files(spark, folder))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return the position and checksum of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksums(
        pack_in_hilbert_order(docs, Encoder.from_file(spark, PACKING_END_ID))
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count and the lowest id in its connected component."""
    return find_groups_with_link_counts(read_table(spark, data_dir, "documents"))


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that already occur earlier in the corpus."""
    return drop_repeated_spans(read_table(spark, data_dir, "documents"))


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace the binary ``ids`` column with its checksum, ``ids_crc32``."""
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
