"""Add-to-cart sequence analysis: aisle transitions and product centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import count_cart_transitions, get_primary_aisles
from basketry.operators.graph import pagerank
from basketry.sources.lake import read_lake_star
from basketry.star import StarSchema


def aisle_transitions(star: StarSchema) -> DataFrame:
    """Compute aisle-to-aisle transition counts and probabilities for consecutive cart items."""
    transitions = count_cart_transitions(
        star.lines.join(get_primary_aisles(star.products), "product_id"), "aisle_id"
    )
    source_totals = transitions.groupBy("source").agg(
        F.sum("moves").alias("departures")
    )
    return transitions.join(source_totals, "source").selectExpr(
        "source AS from_aisle_id",
        "target AS to_aisle_id",
        "moves",
        "moves / departures AS probability",
    )


def product_centrality(star: StarSchema) -> DataFrame:
    """Compute each product's PageRank in the graph of transitions between consecutive cart items."""
    nodes = star.lines.select(F.col("product_id").alias("node")).distinct()
    edges = count_cart_transitions(star.lines, "product_id").filter("source != target")
    scores = pagerank(nodes, edges.withColumnRenamed("moves", "weight"))
    return scores.withColumnRenamed("node", "product_id")


def cart_aisle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aisle transitions from the data lake for store layout planning."""
    return aisle_transitions(read_lake_star(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product PageRank from the data lake's cart transitions."""
    return product_centrality(read_lake_star(spark, data_dir))
