"""Market basket analysis: product co-occurrence, association rules and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.graph import connected_components
from basketry.operators.pairs import (
    build_frequent_product_baskets,
    symmetrize_pairs,
    count_cooccurrences,
)
from basketry.operators.tables import top_per_group, union_all
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize, replace_materialized
from basketry.star import StarSchema


def compute_support_threshold(
    total_count: int, min_count: int, min_support: float
) -> int:
    """Return the smallest count that meets both minimums, avoiding floating-point error."""
    return max(min_count, math.ceil(Fraction(str(min_support)) * total_count))


def pair_rules(
    star: StarSchema, min_baskets: int = 5, min_support: float = 0.0001
) -> DataFrame:
    """Compute pairwise association rules in both directions, with confidence and lift."""
    total_baskets = _count_baskets(star)
    pairs = count_cooccurrences(
        star.lines, compute_support_threshold(total_baskets, min_baskets, min_support)
    )
    confidence = F.col("baskets") / F.col("baskets_a")
    return symmetrize_pairs(pairs).select(
        F.col("a").alias("antecedent_id"),
        F.col("b").alias("consequent_id"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("baskets_b") / total_baskets)).alias("lift"),
    )


def closest_partners(
    star: StarSchema, size: int = 5, min_baskets: int = 3
) -> DataFrame:
    """Return each product's top co-purchases, ranked by Jaccard so best sellers don't dominate."""
    partners = symmetrize_pairs(
        count_cooccurrences(star.lines, min_baskets)
    ).selectExpr(
        "a AS product_id",
        "b AS partner_id",
        "baskets",
        "baskets / (baskets_a + baskets_b - baskets) AS jaccard",
    )
    order_by = [F.desc("jaccard"), F.desc("baskets"), "partner_id"]
    return top_per_group(partners, "product_id", order_by, size).select(
        "product_id", "rank", "partner_id", "baskets", "jaccard"
    )


def common_pairs(star: StarSchema, min_support: float = 0.002) -> DataFrame:
    """Return the product pairs that occur in at least ``min_support`` of all baskets.

    Only products that meet the threshold themselves are counted. There are at most (mean lines per
    order) / ``min_support`` of them regardless of data size, so the counts can stay exact.
    """
    pairs = count_cooccurrences(
        star.lines, compute_support_threshold(_count_baskets(star), 1, min_support)
    )
    return pairs.selectExpr("a AS product_a", "b AS product_b", "baskets")


def bundles(star: StarSchema, min_baskets: int = 5, min_percent: int = 20) -> DataFrame:
    """Group products into bundles, the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_percent`` of each one's baskets.
    """
    meets_threshold = (
        F.col("baskets") * 100 >= F.greatest("baskets_a", "baskets_b") * min_percent
    )
    edges = count_cooccurrences(star.lines, min_baskets).filter(meets_threshold)
    edges = materialize(edges.selectExpr("a AS source", "b AS target"), "product_links")
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    components = connected_components(edges)
    return (
        components.join(
            components.groupBy("component").agg(F.count("*").alias("size")), "component"
        )
        .join(endpoints.groupBy("node").agg(F.count("*").alias("links")), "node")
        .selectExpr(
            "node AS product_id",
            "component AS bundle_id",
            "size AS bundle_size",
            "links",
        )
    )


def common_itemsets(
    star: StarSchema, min_baskets: int = 30, min_support: float = 0.002
) -> DataFrame:
    """Mine all frequent itemsets, of any size.

    Itemsets are extended one product at a time within each basket, and infrequent ones are pruned
    at every level. Identical baskets are processed once. Unlike an FP-tree, this keeps per-task
    memory independent of data size.
    """
    total_baskets = _count_baskets(star)
    threshold = compute_support_threshold(total_baskets, min_baskets, min_support)
    order_baskets = build_frequent_product_baskets(star.lines, threshold)
    distinct_baskets = order_baskets.groupBy(
        F.sort_array("products").alias("products")
    ).count()
    prefixes = materialize(distinct_baskets, "basket_kinds")
    occurrences = prefixes.withColumn("last", F.explode("products"))
    occurrences = occurrences.withColumn("product_ids", F.array("last"))
    levels = []
    while True:
        counts = occurrences.groupBy("product_ids").agg(F.sum("count").alias("baskets"))
        levels.append(
            materialize(counts.filter(F.col("baskets") >= threshold), "itemsets")
        )
        # Apriori property: a frequent itemset of size n + 1 has n + 1 frequent subsets of size n.
        if levels[-1].count() <= len(levels):
            break
        extendable = occurrences.filter("last < array_max(products)")
        prefixes = replace_materialized(
            prefixes, extendable.join(levels[-1], "product_ids", "left_semi"), "stems"
        )
        occurrences = (
            prefixes.withColumn("next", F.explode("products"))
            .filter("next > last")
            .withColumn("product_ids", F.array_append("product_ids", F.col("next")))
            .selectExpr("products", "count", "next AS last", "product_ids")
        )
    return union_all(levels).select(
        "product_ids",
        F.size("product_ids").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _count_baskets(star: StarSchema) -> int:
    return star.lines.select("order_id").distinct().count()


def product_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise product association rules from the data lake."""
    return pair_rules(read_lake_star(spark, data_dir))


def bought_together_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchase recommendations for each product in the data lake."""
    return closest_partners(read_lake_star(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that occur in at least 0.2% of the data lake's baskets."""
    return common_pairs(read_lake_star(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products in the data lake that could be sold or shelved together."""
    return bundles(read_lake_star(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from the data lake's baskets."""
    return common_itemsets(read_lake_star(spark, data_dir))
