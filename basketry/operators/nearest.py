"""Top-k search by dot product, without a cross join of queries and items."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.tables import top_per_group
from basketry.sources.scratch import materialize

MATCH_SCHEMA = "id bigint, rank int, item bigint, score double"
# Maximum number of vectors to broadcast, or to hold in one task at a time.
VECTORS_PER_SHARD = 200_000
ITEMS_PER_BLOCK = 256
# An approximate search over n items uses CELL_FACTOR * sqrt(n) cells.
CELL_FACTOR = 4
CELLS_PER_ITEM = 3
CELLS_PER_QUERY = 8

Batches = Iterable[pa.RecordBatch]


def exact_top_k(
    queries: DataFrame, items: DataFrame, k: int, shard_size: int = VECTORS_PER_SHARD
) -> DataFrame:
    """Return the top ``k`` items for each query ``id``, skipping those in its ``excluded`` array.

    Queries and items each have a ``vector``; items are keyed by ``item``. Items that fit in one
    shard are broadcast. Otherwise, query shards are cogrouped with item shards and the per-shard
    results are merged and re-ranked. Ties are broken by the lowest item id.
    """
    queries = queries.select("id", "vector", "excluded")
    items = items.select("item", "vector")
    search = _make_top_k_searcher(k)
    num_item_shards = math.ceil(items.count() / shard_size)
    if num_item_shards <= 1:
        broadcast_items = queries.sparkSession.sparkContext.broadcast(
            items.toArrow().to_batches()
        )
        return queries.mapInArrow(
            lambda batches: search(batches, broadcast_items.value), MATCH_SCHEMA
        )
    num_query_shards = math.ceil(queries.count() / shard_size) or 1
    queries = queries.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_query_shards}) AS query_shard",
        f"explode(sequence(0L, {num_item_shards - 1})) AS item_shard",
    )
    items = items.selectExpr(
        "*",
        f"explode(sequence(0L, {num_query_shards - 1})) AS query_shard",
        f"pmod(xxhash64(item), {num_item_shards}) AS item_shard",
    )
    return _top_k_across_shards(queries, items, ["query_shard", "item_shard"], k)


def approximate_top_k(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Approximate :func:`exact_top_k` for unit vectors in O(n^1.5) with an inverted file index.

    Cell centroids are randomly sampled items, so dense regions get more cells. Each item is
    assigned to its nearest few cells, each query probes its nearest few, and the resulting
    candidates are ranked exactly.
    """
    num_cells = math.ceil(CELL_FACTOR * math.sqrt(items.count()))
    centroids = materialize(
        items.orderBy(F.xxhash64("item")).limit(num_cells), "centres"
    )

    def assign_cells(df: DataFrame, key: str, cells_per_row: int) -> DataFrame:
        cell_queries = df.selectExpr(
            f"{key} AS id", "vector", "array()::array<bigint> AS excluded"
        )
        nearest_cells = exact_top_k(cell_queries, centroids, cells_per_row).selectExpr(
            f"id AS {key}", "item AS cell"
        )
        return materialize(df.join(nearest_cells, key), "cells")

    indexed_items = assign_cells(items, "item", CELLS_PER_ITEM)
    return _top_k_across_shards(
        assign_cells(queries, "id", CELLS_PER_QUERY), indexed_items, ["cell"], k
    )


def _top_k_across_shards(
    queries: DataFrame, items: DataFrame, shard_keys: list[str], k: int
) -> DataFrame:
    search = _make_top_k_searcher(k)
    columns = {
        "id": pa.int64(),
        "rank": pa.int32(),
        "item": pa.int64(),
        "score": pa.float64(),
    }

    def search_shard(shard_queries: pa.Table, shard_items: pa.Table) -> pa.Table:
        match_batches = search(
            shard_queries.to_batches(10_000), shard_items.to_batches()
        )
        return pa.Table.from_batches(match_batches, pa.schema(columns))

    cogrouped = queries.groupBy(shard_keys).cogroup(items.groupBy(shard_keys))
    shard_matches = cogrouped.applyInArrow(search_shard, MATCH_SCHEMA).repartition("id")
    deduplicated = shard_matches.groupBy("id", "item").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(deduplicated, "id", [F.desc("score"), "item"], k)
    return ranked.select(*columns)


def _make_top_k_searcher(
    k: int,
) -> Callable[[Batches, Batches], Iterator[pa.RecordBatch]]:
    """Build a search that scans items by descending norm until none can enter a query's top k."""

    def to_matrix(vectors: pa.ListArray) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)

    def search(
        query_batches: Batches, item_batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        if not sum(map(len, item_batches)):
            return
        items = pa.concat_batches(item_batches)
        item_ids = items["item"].to_numpy()
        item_vectors = to_matrix(items["vector"])
        item_norms = np.linalg.norm(item_vectors, axis=1)
        sort_order = np.lexsort((item_ids, -item_norms))
        item_ids = item_ids[sort_order]
        item_vectors = item_vectors[sort_order]
        item_norms = item_norms[sort_order]
        for batch in filter(len, query_batches):
            query_vectors = to_matrix(batch["vector"])
            excluded = batch["excluded"]
            query_norms = np.linalg.norm(query_vectors, axis=1)
            excluded_rows = excluded.value_parent_indices().to_numpy()
            excluded_indices = (
                pc.index_in(excluded.flatten(), pa.array(item_ids))
                .fill_null(-1)
                .to_numpy()
            )
            top_scores = np.full((len(batch), k), -np.inf)
            top_indices = np.zeros((len(batch), k), np.int64)
            for start in range(0, len(item_ids), ITEMS_PER_BLOCK):
                is_active = top_scores[:, -1] <= query_norms * item_norms[start] * (
                    1 + 1e-12
                )
                rows = np.flatnonzero(is_active)
                if not len(rows):
                    break
                block_scores = (
                    query_vectors[rows]
                    @ item_vectors[start : start + ITEMS_PER_BLOCK].T
                )
                in_block = (
                    is_active[excluded_rows]
                    & (excluded_indices >= start)
                    & (excluded_indices < start + ITEMS_PER_BLOCK)
                )
                block_scores[
                    np.searchsorted(rows, excluded_rows[in_block]),
                    excluded_indices[in_block] - start,
                ] = -np.inf
                can_improve = block_scores.max(axis=1) >= top_scores[rows, -1]
                rows = rows[can_improve]
                # The first k columns hold the current top k; the rest hold this block's items.
                candidate_scores = np.hstack(
                    [top_scores[rows], block_scores[can_improve]]
                )
                block_indices = np.tile(
                    start + np.arange(block_scores.shape[1]), (len(rows), 1)
                )
                candidate_indices = np.hstack([top_indices[rows], block_indices])
                best = np.lexsort((item_ids[candidate_indices], -candidate_scores))[
                    :, :k
                ]
                top_indices[rows] = np.take_along_axis(candidate_indices, best, axis=1)
                top_scores[rows] = np.take_along_axis(candidate_scores, best, axis=1)
            rows, ranks = np.nonzero(np.isfinite(top_scores))
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "rank": (ranks + 1).astype(np.int32),
                    "item": item_ids[top_indices[rows, ranks]],
                    "score": top_scores[rows, ranks],
                }
            )

    return search
