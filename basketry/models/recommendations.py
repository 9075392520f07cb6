"""Recommend products that a user has never bought, using collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.models.quality import report_quality
from basketry.operators.baskets import build_baskets, explode_products, with_users
from basketry.operators.factorize import fit_column_factors, compute_weighted_sums
from basketry.operators.nearest import exact_top_k
from basketry.operators.tables import union_all
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

RECOMMENDATION_QUALITY_TABLE = "recommendation_quality"

# Added to every product's buyer count so that a few buyers cannot dominate a latent factor.
DAMPING_BUYERS = 10


def recommend(
    warehouse: Warehouse, star: StarSchema, size: int = 10, tastes: int = 12
) -> DataFrame:
    """Return each user's top ``size`` new products, training on prior orders only.

    The user-product matrix is normalized so that heavy buyers and best sellers do not dominate,
    then reduced to ``tastes`` latent factors. Every product the user has not bought is a candidate.
    The hit rate on train orders is written to the warehouse along with that of a best-seller
    baseline.
    """
    users = materialize(_build_user_product_sets(star), "assortments")
    interactions = users.select(
        "id", F.size("products").alias("breadth"), explode_products()
    )
    buyer_counts = interactions.groupBy("product_id").agg(F.count("*").alias("buyers"))
    buyer_counts = materialize(buyer_counts, "buyers")
    scale = F.sqrt(F.col("buyers") + DAMPING_BUYERS)
    entries = interactions.join(buyer_counts, "product_id").select(
        F.col("id").alias("row"),
        F.col("product_id").alias("column"),
        (1 / F.sqrt("breadth") / scale).alias("weight"),
    )
    factors = fit_column_factors(entries, tastes)
    user_vectors = compute_weighted_sums(
        entries, factors.vectors, "column", "row", tastes
    ).toDF("id", "vector")
    item_vectors = (
        factors.scaled()
        .toDF("item", "vector")
        .join(buyer_counts.withColumnRenamed("product_id", "item"), "item")
        .withColumn("vector", F.transform("vector", lambda x: x * scale))
    )
    queries = users.withColumnRenamed("products", "excluded").join(user_vectors, "id")
    recs = exact_top_k(queries, item_vectors, size).toDF(
        "user_id", "rank", "product_id", "score"
    )
    recs = materialize(recs, "recommendations")
    with warehouse.change() as draft:
        report_quality(
            draft,
            RECOMMENDATION_QUALITY_TABLE,
            _compute_hit_rates(recs, users, buyer_counts, size),
        )
    return recs


def _build_user_product_sets(star: StarSchema) -> DataFrame:
    """Return each user's prior ``products`` and those only in train orders (``discoveries``)."""
    orders = star.orders.filter(F.col("eval_set").isin("prior", "train"))
    user_baskets = with_users(build_baskets(star.lines), orders, by=["eval_set"])
    prior, train = (
        F.collect_set(F.when(F.col("eval_set") == eval_set, F.col("product_id")))
        for eval_set in ("prior", "train")
    )
    return (
        user_baskets.select("user_id", "eval_set", explode_products())
        .groupBy(F.col("user_id").alias("id"))
        .agg(prior.alias("products"), F.array_except(train, prior).alias("discoveries"))
        .filter(F.size("products") > 0)
    )


def _compute_hit_rates(
    recs: DataFrame, users: DataFrame, buyer_counts: DataFrame, size: int
) -> DataFrame:
    eval_users = users.filter(F.size("discoveries") > 0)
    best_sellers = exact_top_k(
        eval_users.selectExpr("id", "array(1D) AS vector", "products AS excluded"),
        buyer_counts.selectExpr(
            "product_id AS item", "array(double(buyers)) AS vector"
        ),
        size,
    )
    all_recs = union_all(
        [
            recs.selectExpr("user_id AS id", "product_id AS item", "true AS learned"),
            best_sellers.selectExpr("id", "item", "false AS learned"),
        ]
    )
    return (
        eval_users.select("id", F.explode("discoveries").alias("item"))
        .join(all_recs, ["id", "item"], "left")
        .groupBy("id")
        .agg(
            F.bool_or("learned").alias("hit"),
            F.bool_or(~F.col("learned")).alias("baseline_hit"),
        )
        .selectExpr(
            "count(*) AS judged_users",
            "try_divide(count_if(hit), count(*)) AS hit_rate",
            "try_divide(count_if(baseline_hit), count(*)) AS baseline_hit_rate",
        )
    )


def recommend_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products for each user in a data lake."""
    return recommend(create_scratch_warehouse(spark), read_lake_star(spark, data_dir))
