"""Predict an aisle from a product's name, for products that reports would otherwise drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.models.quality import HOLD_OUT_EVERY, report_quality
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

AISLE_VOTES_TABLE = "aisle_word_votes"
AISLE_QUALITY_TABLE = "aisle_model_quality"

# Scale votes to integers so that sums, and therefore ties, do not depend on row order.
VOTE_SCALE = 1_000_000


def suggest_aisles(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Return each product's known aisle, if any, and the aisle predicted from its name.

    Each word votes for an aisle with the squared fraction of its products in that aisle, so one
    distinctive word outweighs many common ones. Names with no known words fall back to the most
    common aisle. Every fifth product is held out, and the holdout accuracy is written to the
    warehouse along with the votes.
    """
    products = materialize(_label_products(star), "labelled_products")
    words = products.select("*", F.explode("words").alias("word"))
    train_filter = "known_aisle_id IS NOT NULL AND NOT held_out"
    default_aisle = (
        products.filter(train_filter)
        .agg(F.mode("known_aisle_id", deterministic=True))
        .scalar()
    )
    with warehouse.change() as draft:
        votes = draft.replace(
            AISLE_VOTES_TABLE, _compute_word_votes(words.filter(train_filter))
        )
        top_aisle = F.min_by("aisle_id", F.struct(-F.col("votes"), "aisle_id"))
        top_aisles = (
            words.join(votes, "word")
            .groupBy("product_id", "aisle_id")
            .agg(F.sum("vote").alias("votes"))
            .groupBy("product_id")
            .agg(top_aisle.alias("predicted_aisle_id"))
        )
        predicted = F.coalesce(
            "predicted_aisle_id", F.when(F.col("words").isNotNull(), default_aisle)
        )
        suggestions = products.join(top_aisles, "product_id", "left")
        suggestions = suggestions.withColumn("predicted_aisle_id", predicted).drop(
            "words"
        )
        suggestions = materialize(suggestions, "suggested_aisles")
        metrics = suggestions.filter("held_out").selectExpr(
            "count(predicted_aisle_id) AS held_out_products",
            "avg(int(predicted_aisle_id = known_aisle_id)) AS accuracy",
        )
        report_quality(draft, AISLE_QUALITY_TABLE, metrics)
    return suggestions


def _label_products(star: StarSchema) -> DataFrame:
    valid_aisles = star.aisles.selectExpr(
        "aisle_id", "aisle_id AS known_aisle_id"
    ).distinct()
    name = F.min(F.nullif("product_name", F.lit("")))
    label = F.min("known_aisle_id")
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    return (
        star.products.dropna(subset="product_id")
        .join(valid_aisles, "aisle_id", "left")
        .groupBy("product_id")
        .agg(
            label.alias("known_aisle_id"),
            (label.isNotNull() & (F.col("product_id") % HOLD_OUT_EVERY == 0)).alias(
                "held_out"
            ),
            words.alias("words"),
        )
    )


def _compute_word_votes(train_words: DataFrame) -> DataFrame:
    word_aisle_counts = train_words.groupBy(
        "word", F.col("known_aisle_id").alias("aisle_id")
    ).count()
    word_totals = word_aisle_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    # Smooth with a pseudocount of 2 to avoid overconfidence in words seen only once.
    share = F.col("count") / (F.col("uses") + 2)
    return word_aisle_counts.join(word_totals, "word").select(
        "word", "aisle_id", F.ceil(share * share * VOTE_SCALE).alias("vote")
    )


def predict_product_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict aisles for a data lake's products so reports can include those without one."""
    return suggest_aisles(
        create_scratch_warehouse(spark), read_lake_star(spark, data_dir)
    )
