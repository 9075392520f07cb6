"""Linear models stored as a table of weights, so that scoring is a plain SQL expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.scratch import cached, create_local_dataframe

INTERCEPT = "intercept"
WEIGHT_SCHEMA = "feature string, weight double"

# Minimal L2 regularization to keep constant or duplicate features from making the fit singular.
RIDGE_PENALTY = 1e-5


def fit_weights(
    examples: DataFrame, features: Mapping[str, str], label: Column, family: str
) -> DataFrame:
    """Fit a ``gaussian`` or ``binomial`` GLM on named SQL expressions and return its weights.

    The result is empty if there are no examples.
    """
    values = F.expr(f"CAST(array({', '.join(features.values())}) AS array<double>)")
    labelled = examples.select(
        values.alias("values"), label.cast("double").alias("label")
    )
    weights = []
    with cached(labelled) as train_df:
        if train_df.count():
            estimator = GeneralizedLinearRegression(
                family=family, regParam=RIDGE_PENALTY, tol=1e-4
            )
            model = estimator.fit(
                train_df.withColumn("features", array_to_vector("values"))
            )
            weights = [
                (INTERCEPT, model.intercept),
                *zip(features, model.coefficients.toArray()),
            ]
    return create_local_dataframe(
        examples.sparkSession, weights, WEIGHT_SCHEMA
    ).coalesce(1)


def linear_score(weights: DataFrame, features: Mapping[str, str]) -> Column:
    """Return an expression for the intercept plus the weighted sum of the features."""
    expressions = {INTERCEPT: "1", **features}
    terms = [
        f"{weight!r}D * ({expressions[name]})"
        for name, weight in sorted(weights.collect())
    ]
    return F.expr(" + ".join(terms) or "0D")
