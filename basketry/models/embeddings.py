"""Product embeddings in which products with similar cart neighbours have similar vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.models.quality import HOLD_OUT_EVERY, report_quality
from basketry.operators.baskets import count_cart_transitions
from basketry.operators.factorize import TOLERANCE, Factors, fit_column_factors
from basketry.operators.nearest import exact_top_k, approximate_top_k
from basketry.session import get_shuffle_partitions
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

EMBEDDING_QUALITY_TABLE = "embedding_quality"
SEARCH_QUALITY_TABLE = "related_products_quality"

# Regularization: this multiple of the mean degree is added to every product's degree so that
# chance co-occurrences of rare products cannot dominate a component.
DAMPING = 2
RECALL_SAMPLE_SIZE = 500


def embed_products(
    warehouse: Warehouse,
    star: StarSchema,
    dimensions: int = 16,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return a unit-length ``embedding`` per sold product, or zeros if it has no cart neighbours.

    The vectors are the leading components of the regularized cart adjacency graph (Qin and Rohe,
    "Regularized Spectral Clustering"), each scaled by its prominence. The final model is trained
    on all orders. An evaluation model is trained first, with every fifth order held out. Its win
    rate (how often a true held-out neighbour is closer than a negative sample from another cart)
    is written to the warehouse along with that of a popularity baseline.
    """
    held_out = F.col("order_id") % HOLD_OUT_EVERY == 0
    train_transitions, holdout_transitions = (
        materialize(
            count_cart_transitions(lines, "product_id").filter("source != target"),
            "steps",
        )
        for lines in (star.lines.filter(~held_out), star.lines.filter(held_out))
    )
    eval_factors, degrees = _fit(train_transitions, dimensions, tolerance)
    eval_embeddings = materialize(
        _with_embeddings(degrees, eval_factors), "trial_embeddings"
    )
    factors, _ = _fit(
        train_transitions.union(holdout_transitions),
        dimensions,
        tolerance,
        eval_factors,
    )
    sold_products = star.lines.select("product_id").distinct()
    embeddings = materialize(_with_embeddings(sold_products, factors), "embeddings")
    with warehouse.change() as draft:
        report_quality(
            draft,
            EMBEDDING_QUALITY_TABLE,
            _compute_win_rates(holdout_transitions, eval_embeddings),
        )
    return embeddings


def find_nearest_products(
    warehouse: Warehouse, embeddings: DataFrame, size: int = 5
) -> DataFrame:
    """Return each embedded product's nearest neighbours by cosine ``similarity``, excluding itself.

    The search is approximate. Its ``recall`` is measured against an exact search on a fixed-size
    sample of products and written to the warehouse.
    """
    items = embeddings.filter(F.exists("embedding", lambda x: x != 0)).toDF(
        "item", "vector"
    )
    queries = items.selectExpr("item AS id", "vector", "array(item) AS excluded")
    nearest = materialize(approximate_top_k(queries, items, size), "nearest")
    sample_queries = queries.orderBy(F.hash("id")).limit(RECALL_SAMPLE_SIZE)
    retrieved = nearest.selectExpr("id", "item", "true AS found")
    ground_truth = exact_top_k(sample_queries, items, size).join(
        retrieved, ["id", "item"], "left"
    )
    with warehouse.change() as draft:
        recall = ground_truth.selectExpr("try_divide(count(found), count(*)) AS recall")
        report_quality(draft, SEARCH_QUALITY_TABLE, recall)
    return nearest.toDF("product_id", "rank", "related_id", "similarity")


def relate_products(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Train product embeddings and run :func:`find_nearest_products` on them."""
    return find_nearest_products(warehouse, embed_products(warehouse, star))


def _fit(
    transitions: DataFrame,
    dimensions: int,
    tolerance: float,
    warm_start: Factors | None = None,
) -> tuple[Factors, DataFrame]:
    """Return the transition graph's factors and each product's weighted degree (``ties``)."""
    edges = (
        transitions.selectExpr(
            "moves", "stack(2, source, target, target, source) AS (row, column)"
        )
        .groupBy("row", "column")
        .agg(F.sqrt(F.sum("moves")).alias("tie"))
    )
    edges = materialize(edges, "neighbours")
    degrees = materialize(
        edges.groupBy("row").agg(F.sum("tie").alias("ties")), "margins"
    )
    regularizer = DAMPING * (degrees.agg(F.avg("ties")).first()[0] or 0)
    scale = F.sqrt((F.col("of_row") + regularizer) * (F.col("of_column") + regularizer))
    graph = (
        edges.join(degrees.toDF("row", "of_row"), "row")
        .join(degrees.toDF("column", "of_column"), "column")
        .select("row", "column", (F.col("tie") / scale).alias("weight"))
    )
    return fit_column_factors(graph, dimensions, tolerance, warm_start), degrees.toDF(
        "product_id", "ties"
    )


def _with_embeddings(products: DataFrame, factors: Factors) -> DataFrame:
    vectors = products.join(
        factors.scaled().toDF("product_id", "vector"), "product_id", "left"
    )
    vectors = vectors.withColumn("length", F.sqrt(_dot("vector", "vector")))
    normalized = F.when(
        F.col("length") > 0, F.transform("vector", lambda x: x / F.col("length"))
    )
    zeros = F.array_repeat(F.lit(0.0), len(factors.prominence))
    return vectors.select(
        *products.columns, normalized.otherwise(zeros).alias("embedding")
    )


def _compute_win_rates(transitions: DataFrame, products: DataFrame) -> DataFrame:
    pair_hash = F.xxhash64("source", "target")
    n_partitions = get_shuffle_partitions(transitions.sparkSession)
    hash_window = Window.partitionBy(F.pmod(pair_hash, n_partitions)).orderBy(pair_hash)
    triplets = transitions.withColumn(
        "decoy", F.lead("target").over(hash_window)
    ).filter("decoy != source")
    for role in ("source", "target", "decoy"):
        triplets = triplets.join(
            products.toDF(role, f"{role}_ties", f"{role}_vector"), role
        )
    similarity_diff = _dot("source_vector", "target_vector") - _dot(
        "source_vector", "decoy_vector"
    )
    popularity_diff = F.col("target_ties") - F.col("decoy_ties")
    return triplets.agg(
        F.count("*").alias("held_out_pairs"),
        F.avg((1 + F.signum(similarity_diff)) / 2).alias("win_rate"),
        F.avg((1 + F.signum(popularity_diff)) / 2).alias("baseline_win_rate"),
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute embeddings for a data lake's products, for use in search and downstream models."""
    return embed_products(
        create_scratch_warehouse(spark), read_lake_star(spark, data_dir)
    )


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product in a data lake, return the five with the most similar cart neighbours."""
    return relate_products(
        create_scratch_warehouse(spark), read_lake_star(spark, data_dir)
    )
