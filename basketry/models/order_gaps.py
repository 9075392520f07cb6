"""Predict the number of days until a user's next order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.models.linear import fit_weights, linear_score
from basketry.models.quality import report_quality
from basketry.schemas import MAX_ORDER_GAP_DAYS
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

GAP_MODEL_TABLE = "order_gap_model"
GAP_QUALITY_TABLE = "order_gap_model_quality"

# Every feature is scaled by a shrinkage weight (trust), so predictions for users with little
# history shrink toward the global baseline gap.
FEATURES = {
    "trust": "trust",
    "mean_gap": "trust * mean_gap",
    "last_gap": "trust * last_gap",
    "share_of_longest_gaps": "trust * longest_share",
}


def forecast_gaps(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Fit a model on the gaps of train orders and return ``predicted_days`` for each test order.

    The model and its error on the test orders are stored in the warehouse.
    """
    targets = materialize(_build_gap_features(star.orders), "gap_targets")
    train_df = targets.filter("is_train AND NOT is_test AND gap IS NOT NULL")
    weights = fit_weights(train_df, FEATURES, F.col("gap"), "gaussian")
    days = F.greatest(
        F.lit(0.0), F.least(linear_score(weights, FEATURES), F.lit(MAX_ORDER_GAP_DAYS))
    )
    forecasts = targets.filter("is_test").withColumn("predicted_days", days)
    median_gap = train_df.agg(F.percentile_approx("gap", 0.5)).scalar()
    metrics = forecasts.withColumn("usual_gap", median_gap).selectExpr(
        "count(gap) AS test_orders",
        "avg(abs(predicted_days - gap)) AS mean_absolute_error",
        "avg(abs(usual_gap - gap)) AS error_of_median",
    )
    with warehouse.change() as draft:
        draft.replace(GAP_MODEL_TABLE, weights)
        report_quality(draft, GAP_QUALITY_TABLE, metrics)
    return forecasts.select("user_id", "order_id", "predicted_days")


def _build_gap_features(orders: DataFrame) -> DataFrame:
    """Return train and test orders with their ``gap`` and features from the user's prior orders."""
    days = F.col("days_since_prior_order")
    eval_set_flags = [
        F.bool_or(F.col("eval_set") == s).alias(f"is_{s}")
        for s in ("prior", "train", "test")
    ]
    distinct_orders = orders.groupBy("user_id", "order_id").agg(
        *eval_set_flags,
        F.min("order_number").alias("order_number"),
        F.max(F.when(days.between(0, MAX_ORDER_GAP_DAYS), days)).alias("gap"),
    )
    is_target = F.col("is_train") | F.col("is_test")
    user_features = (
        distinct_orders.filter(
            F.col("is_prior") & ~is_target & F.col("gap").isNotNull()
        )
        .groupBy("user_id")
        .agg(
            (F.count("*") / (F.count("*") + 2)).alias("trust"),
            F.avg("gap").alias("mean_gap"),
            F.max_by("gap", F.struct("order_number", "order_id")).alias("last_gap"),
            F.avg((F.col("gap") == MAX_ORDER_GAP_DAYS).cast("int")).alias(
                "longest_share"
            ),
        )
    )
    targets = distinct_orders.filter(is_target).join(user_features, "user_id", "left")
    return targets.fillna(0.0, user_features.columns[1:])


def predict_next_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict order gaps for a data lake's test users, storing the model in a scratch warehouse."""
    return forecast_gaps(
        create_scratch_warehouse(spark), read_lake_star(spark, data_dir)
    )
