"""K-means segmentation of users by their share of purchases in each department."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.errors import NotConvergedError
from basketry.operators.baskets import purchases
from basketry.session import run_in_parallel
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

SEGMENT_PROFILES_TABLE = "segment_profiles"
MAX_ITERATIONS = 2_000
# K-means converges once no centroid moves further than this; features are purchase shares.
CONVERGENCE_TOLERANCE = 1e-3


def segment(
    warehouse: Warehouse, star: StarSchema, segments: int = 8, starts: int = 4
) -> DataFrame:
    """Return each user's ``segment`` and centroid ``distance`` from the best of several k-means runs.

    Also writes each segment's size and mean department shares to the warehouse.
    """
    user_shares = materialize(_compute_department_shares(star), "department_shares")
    departments = user_shares.select(F.explode(F.map_keys("shares"))).distinct()
    department_ids = sorted(department for (department,) in departments.collect())
    share_cols = [
        F.expr(f"coalesce(shares[{department}L], 0D)") for department in department_ids
    ]
    points = user_shares.withColumn("point", F.array(share_cols).cast("array<double>"))
    assigned = (
        _assign_segments(points, segments, starts)
        if department_ids
        else points.withColumn("segment", F.lit(0))
    )
    means = F.array([F.avg(share_col) for share_col in share_cols]).cast(
        "array<double>"
    )
    profiles = assigned.groupBy("segment").agg(
        F.count("*").alias("users"),
        F.map_from_arrays(F.lit(department_ids).cast("array<bigint>"), means).alias(
            "mean_shares"
        ),
    )
    with warehouse.change() as transaction:
        profiles = transaction.replace(SEGMENT_PROFILES_TABLE, profiles)
    squared_diffs = F.zip_with(
        "point", F.map_values("mean_shares"), lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(profiles, "segment").select(
        "user_id", "purchases", "segment", distance.alias("distance")
    )


def _compute_department_shares(star: StarSchema) -> DataFrame:
    product_departments = (
        star.products.select("product_id", "department_id").dropna().distinct()
    )
    counts = F.map_from_entries(F.collect_list(F.struct("department_id", "count")))
    shares = F.transform_values("counts", lambda _, count: count / F.col("purchases"))
    return (
        purchases(star.orders, star.lines)
        .join(product_departments, "product_id")
        .groupBy("user_id", "department_id")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("purchases"), counts.alias("counts"))
        .select("user_id", "purchases", shares.alias("shares"))
    )


def _assign_segments(points: DataFrame, segments: int, starts: int) -> DataFrame:
    vectors = points.withColumn("features", array_to_vector("point"))
    params = {"k": segments, "maxIter": MAX_ITERATIONS, "tol": CONVERGENCE_TOLERANCE}
    fit_jobs = [
        partial(KMeans(seed=seed, **params).fit, vectors) for seed in range(starts)
    ]
    best_model = min(
        run_in_parallel(points.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter == MAX_ITERATIONS:
        raise NotConvergedError(
            f"the segments still moved after {MAX_ITERATIONS} iterations"
        )
    return best_model.setPredictionCol("segment").transform(vectors)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a data lake's users into eight segments with similar preferences, for targeting."""
    return segment(create_scratch_warehouse(spark), read_lake_star(spark, data_dir))
