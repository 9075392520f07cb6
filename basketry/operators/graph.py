"""Iterative graph algorithms over edge lists with ``source`` and ``target`` columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import total
from basketry.operators.tables import union_all
from basketry.session import get_shuffle_partitions, estimate_partition_count
from basketry.sources.scratch import cached, materialize, replace_materialized

CONVERGENCE_CHECK_INTERVAL = 5
# The scores of this many nodes take about 25 MB.
MOST_NODES_TO_BROADCAST = 500_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    The random walk always teleports from dangling nodes (no outgoing ``weight``). Scores sum to 1.
    """
    spark = edges.sparkSession
    edges = materialize(edges, "edges")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = materialize(
        nodes.toDF("source").join(out_weights, "source", "left"), "nodes"
    )
    node_count, non_dangling_count = nodes.agg(F.count("*"), F.count("outflow")).first()
    scores = nodes.selectExpr(
        "source AS node", f"try_divide(1D, {node_count}) AS score"
    )
    if not non_dangling_count:
        return scores
    transition_prob = (damping * F.col("weight") / F.col("outflow")).alias("pull")
    transitions = edges.join(nodes, "source").select(
        "source", "target", transition_prob
    )
    # Zero-weight self-loops carry each node's previous score and outflow through an iteration.
    links = union_all(
        [transitions, nodes.selectExpr("*", "source AS target", "0D AS pull")]
    )
    if node_count <= MOST_NODES_TO_BROADCAST:
        join_hint = "broadcast"
        links = links.repartition(
            estimate_partition_count(spark, edges.count()), "target"
        )
    else:
        join_hint = "shuffle_hash"
        links = links.repartition(get_shuffle_partitions(spark), "source")

    # A score's remaining error can reach its last relative change times the mean length of the
    # walks ending at its node. This is an upper bound on that length.
    max_mean_walk_length = (math.log(node_count / (1 - damping)) + 2) / (1 - damping)
    non_dangling_mass = non_dangling_count / node_count
    total_mass = 1.0
    max_change = math.inf
    with cached(links):
        while max_change * max_mean_walk_length > tolerance / 2:
            teleport_score = (total_mass - damping * non_dangling_mass) / node_count
            checkpoint = scores
            for _ in range(CONVERGENCE_CHECK_INTERVAL):
                scores = _step(
                    scores.selectExpr("node AS source", "score").hint(join_hint),
                    links,
                    teleport_score,
                )
            scores = replace_materialized(checkpoint, scores, "scores")
            total_mass, non_dangling_mass, max_change = scores.agg(
                F.sum("score"),
                total(F.when(F.col("outflow").isNotNull(), F.col("score"))),
                F.max(F.abs(F.col("previous") / F.col("score") - 1)),
            ).first()
    return scores.select("node", (F.col("score") / total_mass).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``: the lowest reachable node id.

    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond"), which halves long chains on each iteration.
    """
    links = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS parent"
    )
    links = materialize(links.distinct(), "links")
    while not _is_forest_of_stars(links):
        links = replace_materialized(links, _small_star(_large_star(links)), "links")
    roots = links.select(F.col("parent").alias("node"), "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def _step(
    source_scores: DataFrame, links: DataFrame, teleport_score: float
) -> DataFrame:
    """Run one PageRank iteration, returning each node's ``score``, ``previous`` and ``outflow``."""
    incoming = links.join(source_scores, "source").groupBy(
        F.col("target").alias("node")
    )
    return incoming.agg(
        F.expr(f"{teleport_score}D + sum(pull * score) AS score"),
        F.expr("max(if(source = target, score, NULL)) AS previous"),
        F.expr("max(outflow) AS outflow"),
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum node in its neighbourhood."""
    min_neighbours = links.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = links.join(min_neighbours, "parent", "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum node among them."""
    min_neighbours = links.groupBy("node").agg(F.min("parent").alias("lowest"))
    relinked = (
        links.join(min_neighbours, "node")
        .filter("parent != lowest")
        .select("parent", "lowest")
    )
    return min_neighbours.union(relinked).toDF("node", "parent").distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    endpoints = links.select("node").union(links.select("parent").distinct())
    return endpoints.groupBy("node").count().filter("count > 1").isEmpty()
