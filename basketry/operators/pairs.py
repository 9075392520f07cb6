"""Co-occurrence counting in chunks of bounded size.

The cost is quadratic in group size, so four optimizations limit it without losing any pairs:
products below the support threshold are pruned first, the largest baskets only add to the counts of
candidate pairs from other baskets, the rest are split into small tiles distributed across all
tasks, and each task emits partial counts per product (stripes) rather than a row per pair. Each
pair is keyed by its less frequent product, so a top seller's pairs are aggregated in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import total
from basketry.operators.baskets import (
    build_baskets,
    explode_products,
    orders_per_product,
)
from basketry.session import get_shuffle_partitions
from basketry.sources.scratch import materialize

TILE_SIZE = 64
LARGE_BASKET_THRESHOLD = 1_000
MAX_DEFERRED_BASKETS = 100
# These bound per-task memory: the tile cells counted per step, the cells expanded into pairs per
# slice, and the partial counts aggregated at once.
CELLS_PER_STEP = 4_000_000
CELLS_PER_SLICE = 100_000
COUNTS_PER_GROUP = 200_000
STRIPE_GROUPS_PER_TASK = 16
# Number of top sellers whose ranks are sent to tasks. No other product has over 1/50,000 of the lines.
MAX_RANKED_PRODUCTS = 50_000


def split_into_tiles(
    groups: DataFrame, array_col: str, upper_half: bool = False
) -> DataFrame:
    """Tile the cross product of each array with itself into ``tile_rows`` and ``tile_columns``.

    With ``upper_half``, tiles entirely below the diagonal are skipped.
    """
    column_start = "top" if upper_half else "1"
    tiles = (
        groups.filter(F.size(array_col) > int(upper_half))
        .selectExpr("*", f"explode(sequence(1, size({array_col}), {TILE_SIZE})) AS top")
        .selectExpr(
            "*",
            f"explode(sequence({column_start}, size({array_col}), {TILE_SIZE})) AS left",
        )
        .select(
            F.hash(*groups.drop(array_col).columns, "top", "left").alias("tile"),
            F.slice(array_col, F.col("top"), TILE_SIZE).alias("tile_rows"),
            F.slice(array_col, F.col("left"), TILE_SIZE).alias("tile_columns"),
        )
    )
    # Fix the partition count, or Spark would coalesce by input size and ignore the fan-out.
    return tiles.repartition(get_shuffle_partitions(groups.sparkSession), "tile").drop(
        "tile"
    )


def build_frequent_product_baskets(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Build baskets, excluding products with fewer than ``min_baskets`` order lines."""
    frequent = lines.groupBy("product_id").count().filter(F.col("count") >= min_baskets)
    frequent = materialize(frequent.select("product_id"), "common_products")
    return build_baskets(lines.join(frequent, "product_id", "left_semi"))


def count_cooccurrences(
    lines: DataFrame, min_baskets: int, size_threshold: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return all product pairs ``a`` < ``b`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the exact pair count; ``baskets_a`` and ``baskets_b`` are the per-product counts.
    """
    order_baskets = materialize(
        build_frequent_product_baskets(lines, min_baskets), "baskets"
    )
    # Defer fewer than min_baskets baskets, so every qualifying pair also occurs in a regular one.
    deferred_ids = _get_largest_order_ids(
        order_baskets, size_threshold, min(min_baskets - 1, MAX_DEFERRED_BASKETS)
    )
    is_deferred = F.col("order_id").isin(deferred_ids)
    regular = order_baskets.filter(~is_deferred).withColumn(
        "products", F.sort_array("products")
    )
    order_counts = materialize(orders_per_product(order_baskets), "sales")
    stripes = count_stripes(
        split_into_tiles(regular, "products", upper_half=True), order_counts
    )
    estimated_pairs = regular.agg(total(F.pow(F.size("products"), 2) / 2)).first()[0]
    pairs = _add_stripes(
        assign_stripe_groups(stripes, int(estimated_pairs)),
        min_baskets - len(deferred_ids),
    )
    if deferred_ids:
        pairs = _add_basket_counts(pairs, order_baskets.filter(is_deferred))
    return (
        pairs.filter(F.col("baskets") >= min_baskets)
        .join(order_counts.toDF("a", "baskets_a"), "a")
        .join(order_counts.toDF("b", "baskets_b"), "b")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair from :func:`count_cooccurrences` in both directions."""
    forward = F.struct("a", "b", "baskets_a", "baskets_b")
    swapped = F.expr(
        "struct(b AS a, a AS b, baskets_b AS baskets_a, baskets_a AS baskets_b)"
    )
    return pairs.select("baskets", F.inline(F.array(forward, swapped)))


def count_stripes(basket_tiles: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Return partial counts (``meetings``) of each product ``a`` with its better-selling ``partners``."""
    ranked = order_counts.orderBy(F.desc("orders"), "product_id").limit(
        MAX_RANKED_PRODUCTS
    )
    best_sellers = ranked.toArrow()["product_id"].combine_chunks()

    def find_chunk_starts(cell_counts: np.ndarray, chunk_size: int) -> np.ndarray:
        return np.flatnonzero(np.diff(np.cumsum(cell_counts) // chunk_size, prepend=-1))

    def build_stripes(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch["tile_rows"]
        columns = batch["tile_columns"]
        # Dictionary-encode the ids so that a pair can be packed into one 64-bit integer.
        encoded = pa.concat_arrays(
            [rows.flatten(), columns.flatten()]
        ).dictionary_encode()
        products = encoded.dictionary
        codes = encoded.indices.to_numpy().astype(np.int64)
        ids = products.to_numpy()
        ranks = (
            pc.index_in(products, best_sellers)
            .fill_null(MAX_RANKED_PRODUCTS)
            .to_numpy()
        )
        # Pair each row with each column of its tile; column codes are stored after all row codes.
        tile_indices = rows.value_parent_indices().to_numpy()
        widths = columns.value_lengths().to_numpy()
        cell_counts = widths[tile_indices]
        column_ends = len(cell_counts) + np.cumsum(widths)[tile_indices]

        def encode_pairs(row_indices: np.ndarray) -> np.ndarray:
            shifts = column_ends[row_indices] - np.cumsum(cell_counts[row_indices])
            a = np.repeat(codes[row_indices], cell_counts[row_indices])
            b = codes[np.arange(len(a)) + np.repeat(shifts, cell_counts[row_indices])]
            is_upper = ids[a] < ids[b]
            a, b = a[is_upper], b[is_upper]
            return np.where(ranks[a] < ranks[b], b << 32 | a, a << 32 | b)

        slices = np.split(
            np.arange(len(cell_counts)),
            find_chunk_starts(cell_counts, CELLS_PER_SLICE)[1:],
        )
        pair_keys, pair_counts = np.unique(
            np.concatenate([*map(encode_pairs, slices)]), return_counts=True
        )
        # np.unique sorts the keys, so each product's pairs are contiguous.
        starts = np.flatnonzero(np.diff(pair_keys >> 32, prepend=-1))
        offsets = np.append(starts, len(pair_keys)).astype(np.int32)
        return pa.record_batch(
            {
                "a": products.take(pair_keys[starts] >> 32),
                "partners": pa.ListArray.from_arrays(
                    offsets, products.take(pair_keys & 0xFFFFFFFF)
                ),
                "meetings": pa.ListArray.from_arrays(
                    offsets, pair_counts.astype(np.int32)
                ),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            cell_counts = pc.multiply(
                *(column.value_lengths() for column in batch.columns)
            ).to_numpy()
            starts = find_chunk_starts(cell_counts, CELLS_PER_STEP)
            for start, end in zip(starts, starts[1:]):
                yield build_stripes(batch[start:end])
            pending = [batch[starts[-1] :]]
        yield from map(build_stripes, pending)

    return basket_tiles.mapInArrow(
        count_partition, "a bigint, partners array<bigint>, meetings array<int>"
    )


def assign_stripe_groups(stripes: DataFrame, meetings: int) -> DataFrame:
    """Hash stripes by product into a ``group``, scaling the number of groups with ``meetings``."""
    min_groups = get_shuffle_partitions(stripes.sparkSession) * STRIPE_GROUPS_PER_TASK
    num_groups = max(min_groups, meetings // COUNTS_PER_GROUP)
    return stripes.withColumn("group", F.pmod(F.xxhash64("a"), num_groups))


def _add_stripes(grouped: DataFrame, min_baskets: int) -> DataFrame:
    """Sum the partial counts per pair, emitting only pairs that reach ``min_baskets``."""

    def merge_counts(partials: list[pa.Table]) -> pa.Table:
        by_pair = pa.concat_tables(partials).group_by(["a", "b"], use_threads=False)
        return by_pair.aggregate([("baskets", "sum")]).rename_columns(
            {"baskets_sum": "baskets"}
        )

    def aggregate_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            partners = batch["partners"]
            pair_counts = batch["meetings"].flatten().cast(pa.int64())
            a = batch["a"].take(partners.value_parent_indices())
            partials.append(
                pa.table({"a": a, "b": partners.flatten(), "baskets": pair_counts})
            )
            if sum(map(len, partials[1:])) > max(COUNTS_PER_GROUP, len(partials[0])):
                partials = [merge_counts(partials)]
        yield from merge_counts(partials).filter(
            pc.field("baskets") >= min_baskets
        ).to_batches()

    num_partitions = get_shuffle_partitions(grouped.sparkSession)
    by_group = grouped.repartition(num_partitions, "group").groupBy("group")
    totals = by_group.applyInArrow(
        aggregate_group, "a bigint, b bigint, baskets bigint"
    )
    return totals.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "baskets")


def _get_largest_order_ids(
    order_baskets: DataFrame, size_threshold: int, limit: int
) -> list[int]:
    sizes = order_baskets.select("order_id", F.size("products").alias("size"))
    largest = (
        sizes.filter(F.col("size") > size_threshold).orderBy(F.desc("size")).take(limit)
    )
    return [row.order_id for row in largest]


def _add_basket_counts(pairs: DataFrame, deferred_baskets: DataFrame) -> DataFrame:
    items = deferred_baskets.select("order_id", explode_products())
    orders_by_product = items.groupBy("product_id").agg(
        F.collect_list("order_id").alias("orders")
    )
    orders_by_product = materialize(orders_by_product, "giant_baskets")
    shared_count = F.coalesce(
        F.array_size(F.array_intersect("orders_a", "orders_b")), F.lit(0)
    )
    return (
        pairs.join(orders_by_product.toDF("a", "orders_a"), "a", "left")
        .join(orders_by_product.toDF("b", "orders_b"), "b", "left")
        .select("a", "b", (F.col("baskets") + shared_count).alias("baskets"))
    )
