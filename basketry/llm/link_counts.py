"""Compute exact link counts per set without materializing a row per link.

Links only occur within a connected component. Sets with the same size and bundles differ only in
n-grams unique to each set, so they form an equivalence class (``kind``) and only one representative
is compared. A component's classes are partitioned into blocks. For each tile (a pair of blocks), a
task sums the overlaps across vertical stripes of bundles and emits one count per class. The work is
still quadratic in the number of classes in a near-duplicate group, but it is distributed across
tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import get_shuffle_partitions
from basketry.sources.scratch import materialize

# Target classes per block; blocks hold fewer if their total bundles would exceed BUNDLES_PER_BLOCK.
KINDS_PER_BLOCK = 1_024
BUNDLES_PER_BLOCK = 500_000
BUNDLES_PER_STRIPE = 1_024


def count_linked_rows(
    segments: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return each ``set_id`` in ``sets`` with ``others``, the total row count of its linked sets.

    ``sets`` provides each set's component as ``label`` and its row count as ``copies``.
    """
    signatures = segments.groupBy("set_id", "size").agg(
        F.expr("bit_xor(xxhash64(sort_array(map_keys(weights)))) AS shape"),
        F.expr("sum(aggregate(map_values(weights), 0L, (x, y) -> x + y)) AS shared"),
        F.sum(F.size("weights")).alias("n_bundles"),
    )
    with_signatures = materialize(sets.join(signatures, "set_id"), "shapes")
    class_keys = ["label", "size", "shape"]
    classes = with_signatures.groupBy(class_keys).agg(
        F.min("set_id").alias("kind"),
        F.sum("copies").alias("n_rows"),
        F.max("n_bundles").alias("n_bundles"),
    )
    classes = materialize(classes, "kinds")

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_links_in_tile(tile, percent)

    segment_arrays = segments.selectExpr(
        "set_id AS kind",
        "map_keys(weights) AS bundles",
        "map_values(weights) AS weights",
    )
    tile_keys = ["label", "low", "high"]
    tile_counts = (
        _assign_tiles(classes, prefixes)
        .join(segment_arrays, "kind")
        .repartition(get_shuffle_partitions(sets.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(count_links, "kind bigint, reached bigint")
    )
    class_counts = classes.join(
        tile_counts.groupBy("kind").agg(F.sum("reached").alias("reached")), "kind"
    )
    intra_class_expr = (
        f"if(100 * shared >= {percent} * (2 * size - shared), n_rows - copies, 0)"
    )
    with_counts = with_signatures.join(
        materialize(class_counts, "reached_rows"), class_keys
    )
    return with_counts.selectExpr("set_id", f"reached + {intra_class_expr} AS others")


def _assign_tiles(classes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each class's ``block`` with itself and every block that shares one of its prefix bundles."""
    required_blocks = F.greatest(
        F.count("*") / KINDS_PER_BLOCK, F.sum("n_bundles") / BUNDLES_PER_BLOCK
    )
    block_counts = materialize(
        classes.groupBy("label").agg(F.ceil(required_blocks).alias("blocks")), "blocks"
    )
    with_blocks = classes.join(block_counts, "label").withColumn(
        "block", F.pmod("kind", "blocks")
    )
    class_cols = ["label", "kind", "size", "n_rows", "block"]
    prefix_entries = with_blocks.filter("blocks > 1").join(
        prefixes.selectExpr("set_id AS kind", "bundle"), "kind"
    )
    blocks_by_bundle = prefix_entries.groupBy("label", "bundle").agg(
        F.collect_set("block").alias("met")
    )
    cross_block = (
        prefix_entries.join(
            materialize(blocks_by_bundle, "blocks_of_bundles"), ["label", "bundle"]
        )
        .select(*class_cols, F.explode("met").alias("other"))
        .filter("other != block")
        .distinct()
    )
    assignments = with_blocks.selectExpr(*class_cols, "block AS other").union(
        cross_block
    )
    return assignments.selectExpr(
        *class_cols, "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _count_links_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """For each class in a tile, count the linked rows from other classes as ``reached``."""
    segment_classes = tile["kind"].to_numpy()
    class_ids, first_indices, class_indices = np.unique(
        segment_classes, return_index=True, return_inverse=True
    )
    sizes, n_rows, blocks = (
        tile[name].to_numpy()[first_indices] for name in ("size", "n_rows", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    bundles, weights = (tile[name].combine_chunks() for name in ("bundles", "weights"))
    row_indices = np.repeat(class_indices, bundles.value_lengths().to_numpy())
    unique_bundles, col_indices = np.unique(
        bundles.flatten().to_numpy(), return_inverse=True
    )
    stripes, col_indices = np.divmod(col_indices, BUNDLES_PER_STRIPE)
    flat_weights = weights.flatten().to_numpy()

    overlaps = np.zeros((len(left), len(right)))
    for stripe in range(stripes.max() + 1):
        in_stripe = stripes == stripe
        weight_matrix = np.zeros(
            (len(class_ids), min(len(unique_bundles), BUNDLES_PER_STRIPE))
        )
        weight_matrix[row_indices[in_stripe], col_indices[in_stripe]] = flat_weights[
            in_stripe
        ]
        overlaps += weight_matrix[left] @ np.sign(weight_matrix[right]).T
    is_linked = (100 + percent) * overlaps >= percent * (
        sizes[left, None] + sizes[right]
    )
    is_linked &= left[:, None] != right
    link_counts = np.zeros(len(class_ids), np.int64)
    link_counts[left], link_counts[right] = (
        is_linked @ n_rows[right],
        n_rows[left] @ is_linked,
    )
    return pa.table({"kind": class_ids, "reached": link_counts})
