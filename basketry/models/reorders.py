"""Predict which previously purchased products a user will reorder in their next order.

A target is a user's ``train`` or ``test`` order. Every fifth train order is held out for
evaluation. To prevent leakage, held-out and test order lines are excluded from features and training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.models.linear import fit_weights, linear_score
from basketry.models.quality import HOLD_OUT_EVERY, report_quality
from basketry.operators.baskets import (
    build_basket_sequences,
    build_baskets,
    explode_products,
    purchases,
)
from basketry.operators.scans import Scanner
from basketry.operators.sieve import BloomFilter
from basketry.operators.tables import union_all
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

REORDER_MODEL_TABLE = "reorder_model"
REORDER_QUALITY_TABLE = "reorder_model_quality"

SCORE_BINS = 10_000
FEATURES = {
    "times_bought": "ln(times)",
    "bought_once": "double(times = 1)",
    "history_length": "ln(basket_count)",
    "baskets_since_first": "ln(span)",
    "baskets_since_last": "ln(1 + absence)",
    "share_of_baskets": "times / basket_count",
    "share_since_first": "times / span",
    "recent_purchases": "recent",
    "lasting_purchases": "lasting",
    "product_repeat_rate": "ln(repeat_rate)",
}


def forecast_reorders(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Train and store the model, then score every target with it."""
    candidates = build_reorder_candidates(star)
    train_reorder_model(warehouse, candidates, star.lines)
    return score_reorders(warehouse, candidates)


def build_reorder_candidates(star: StarSchema) -> DataFrame:
    """Build one feature row per target order and product in that user's prior orders."""
    targets = materialize(_get_target_orders(star.orders), "targets")
    features = _build_user_product_features(
        star, materialize(_with_first_target_flag(targets), "marked_targets")
    )
    # Smooth with a prior of one repeat in ten so that a rare product's rate is neither 0 nor 1.
    repeat_rate = F.expr("(sum(times - 1) + 1) / (sum(span - 1) + 10)").alias(
        "repeat_rate"
    )
    # Count each user-product pair once, whether the user has no targets or many.
    repeat_rates = (
        features.filter("is_first OR order_id IS NULL")
        .groupBy("product_id")
        .agg(repeat_rate)
    )
    candidates = features.filter("order_id IS NOT NULL").drop("is_first")
    return candidates.join(materialize(repeat_rates, "repeat_rates"), "product_id")


def train_reorder_model(
    warehouse: Warehouse, candidates: DataFrame, lines: DataFrame
) -> DataFrame:
    """Train a logistic regression, store it with its holdout metrics, and return the metrics."""
    train_candidates = candidates.filter("is_train")
    order_ids = materialize(
        train_candidates.select("order_id").distinct(), "train_orders"
    )
    prefiltered_lines = BloomFilter.of(order_ids, "order_id").passing(lines)
    labels = build_baskets(prefiltered_lines.join(order_ids, "order_id", "left_semi"))
    labels = labels.select("order_id", explode_products(), F.lit(True).alias("bought"))
    examples = train_candidates.join(labels, ["order_id", "product_id"], "left").fillna(
        {"bought": False}
    )
    train_df = examples.filter("NOT held_out AND times IS NOT NULL")
    with warehouse.change() as draft:
        weights = fit_weights(train_df, FEATURES, F.col("bought"), "binomial")
        draft.replace(REORDER_MODEL_TABLE, weights)
        scored_holdout = _with_probability(examples.filter("held_out"), weights)
        return report_quality(
            draft, REORDER_QUALITY_TABLE, _compute_quality_metrics(scored_holdout)
        )


def score_reorders(warehouse: Warehouse, candidates: DataFrame) -> DataFrame:
    """Predict each candidate's reorder ``probability`` using the stored model."""
    scored = _with_probability(candidates, warehouse.read(REORDER_MODEL_TABLE))
    return scored.select("user_id", "order_id", "product_id", "held_out", "probability")


def _get_target_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(F.col("eval_set").isin("train", "test"))
        .groupBy("user_id", "order_id")
        .agg(F.bool_or(F.col("eval_set") == "train").alias("is_train"))
        .withColumn(
            "held_out", F.col("is_train") & (F.col("order_id") % HOLD_OUT_EVERY == 0)
        )
    )


def _with_first_target_flag(targets: DataFrame) -> DataFrame:
    min_order_ids = targets.groupBy("user_id").agg(F.min("order_id").alias("order_id"))
    first_targets = min_order_ids.withColumn("is_first", F.lit(True))
    return targets.join(first_targets, ["user_id", "order_id"], "left").fillna(
        {"is_first": False}
    )


def _build_user_product_features(star: StarSchema, targets: DataFrame) -> DataFrame:
    """Compute user-product frequency and recency features, left-joined to each user's targets.

    The aggregation and join run in the same task that sequences the user's baskets, so the large
    result is materialized without a shuffle.

    One user's prior order may share its id with another user's held-out or test target. Its
    products are still candidates, but with null features, so its lines cannot leak into the model.
    """
    key_cols = ["user_id", "product_id"]
    age = F.col("basket_count") - F.col("position")

    def compute_features(sequence: DataFrame, _: Scanner) -> DataFrame:
        items = sequence.select(
            "user_id", "basket_count", "position", explode_products()
        )
        stats = items.groupBy(key_cols).agg(
            F.count("*").alias("times"),
            F.max("basket_count").alias("basket_count"),
            (F.max(age) + 1).alias("span"),
            F.min(age).alias("absence"),
            F.sum(F.pow(0.5, age)).alias("recent"),
            F.sum(F.pow(0.85, age)).alias("lasting"),
        )
        return stats.join(targets, "user_id", "left")

    safe_orders, masked_orders = _split_prior_orders(star.orders, targets)
    features = materialize(
        build_basket_sequences(safe_orders, star.lines, compute_features), "habits"
    )
    if masked_orders.isEmpty():
        return features
    masked_lines = BloomFilter.of(masked_orders, "order_id").passing(star.lines)
    existing_pairs = BloomFilter.of(masked_orders, "user_id").passing(features)
    missing_pairs = (
        purchases(masked_orders, masked_lines)
        .select(key_cols)
        .distinct()
        .join(existing_pairs, key_cols, "left_anti")
    )
    return union_all(
        [
            features,
            materialize(
                missing_pairs.join(targets, "user_id", "left"), "sealed_habits"
            ),
        ]
    )


def _split_prior_orders(
    orders: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split non-target prior orders into those safe to use and those that would leak labels."""
    prior = orders.filter(F.col("eval_set") == "prior").select(
        "user_id", "order_id", "order_number"
    )
    bloom_filter = BloomFilter.of(targets, "order_id")
    possible_collisions = bloom_filter.passing(prior).join(
        targets, ["user_id", "order_id"], "left_anti"
    )
    eval_targets = targets.filter("held_out OR NOT is_train")
    safe_orders = materialize(
        possible_collisions.join(eval_targets, "order_id", "left_anti"),
        "cleared_orders",
    )
    masked_orders = materialize(
        possible_collisions.join(eval_targets, "order_id", "left_semi"), "sealed_orders"
    )
    return union_all([bloom_filter.others(prior), safe_orders]), masked_orders


def _with_probability(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    # Impute missing features as if the product had been bought once, five baskets ago.
    defaults = {
        "times": 1,
        "basket_count": 6,
        "span": 6,
        "absence": 5,
        "repeat_rate": 0.1,
    }
    imputed = candidates.fillna({**defaults, "recent": 0.5**5, "lasting": 0.85**5})
    return imputed.withColumn(
        "probability", 1 / (1 + F.exp(-linear_score(weights, FEATURES)))
    )


def _compute_quality_metrics(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and log loss using a fixed number of score bins."""
    likelihood = F.expr("if(bought, probability, 1 - probability)")
    bins = scored.groupBy(F.floor(F.col("probability") * SCORE_BINS).alias("bin")).agg(
        F.count_if("bought").alias("hits"),
        F.count_if(~F.col("bought")).alias("misses"),
        F.sum(-F.log(F.greatest(likelihood, F.lit(1e-15)))).alias("loss"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - F.col("misses") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(hits + misses), 0) AS held_out_rows",
        "sum(hits) / sum(hits + misses) AS reorder_rate",
        "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS area_under_roc",
        "sum(loss) / sum(hits + misses) AS log_loss",
    )


def predict_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict reorders for a data lake's users, storing the model in a scratch warehouse."""
    return forecast_reorders(
        create_scratch_warehouse(spark), read_lake_star(spark, data_dir)
    )
