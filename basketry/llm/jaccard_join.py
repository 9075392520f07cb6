"""Exact Jaccard similarity join of n-gram sets, based on FS-Join (Rong et al.).

N-grams are globally ordered by ascending frequency and vertically partitioned into fragments. Each
set has one segment per fragment; overlaps are computed per fragment and summed per pair. Prefix,
length and position filters prune pairs that cannot reach the threshold, so common passages do not
generate candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.corpus import select_kept_documents
from basketry.llm.link_counts import count_linked_rows
from basketry.llm.shingle_sets import build_members_and_bundles
from basketry.operators.graph import connected_components
from basketry.sources.scratch import materialize

WORDS_PER_SHINGLE = 5
MIN_JACCARD_PERCENT = 80
# A new fragment starts each time the n-gram frequency grows by this factor.
FRAGMENT_FACTOR = 4
# Approximate block size used when pairing sets that share a bundle.
SETS_PER_BLOCK = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links sets whose Jaccard similarity is at least ``percent`` / 100.

    ``members`` maps each document's ``row`` to its ``set_id`` and ``size``. The full text is split
    on whitespace, with A-Z lowercased. A null text or one without words produces an empty set,
    which never matches any set, including another empty one.
    """

    members: DataFrame
    segments: DataFrame
    prefixes: DataFrame
    percent: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        words_per_shingle: int = WORDS_PER_SHINGLE,
        percent: int = MIN_JACCARD_PERCENT,
    ) -> JaccardJoin:
        members, bundles = build_members_and_bundles(docs, words_per_shingle)
        ordered = materialize(
            _order_bundles_globally(members, bundles, percent), "ordered_sets"
        )
        fragment = F.floor(F.log(float(FRAGMENT_FACTOR), "holders")).alias("fragment")
        weights = F.map_from_entries(F.collect_list(F.struct("bundle", "weight")))
        segments = ordered.groupBy("set_id", "size", fragment).agg(
            weights.alias("weights")
        )
        # The overlap of two sets cannot exceed the weight from their first shared bundle onward.
        # This gives `reach`, an upper bound on the size of a matching set.
        reach = F.expr(f"{100 + percent} * rest div {percent} - size AS reach")
        prefix_bundles = ordered.filter(f"100 * rest >= {percent} * size")
        prefixes = prefix_bundles.select("bundle", "set_id", "size", reach)
        return cls(members, materialize(segments, "segments"), prefixes, percent)

    def links(self) -> DataFrame:
        """Return ``a``, ``b``, ``overlap`` and ``jaccard`` once per linked pair of distinct sets.

        The number of links is quadratic in the size of a near-duplicate group; :meth:`groups` and
        :meth:`link_counts` avoid enumerating them.
        """
        counts = self.prefixes.groupBy("bundle").agg(F.count("*").alias("n_sets"))
        entries = self.prefixes.join(
            materialize(counts.filter("n_sets > 1"), "bundles"), "bundle"
        )
        candidates = _join_candidate_pairs(entries, entries).filter(
            "a.set_id < b.set_id"
        )
        return self._verified(candidates.selectExpr("a.set_id AS a", "b.set_id AS b"))

    def link_counts(self) -> DataFrame:
        """Count the other rows linked to each ``row`` as ``n_links``, including exact duplicates."""
        set_counts = materialize(
            self.members.filter("size > 0").groupBy("set_id").count(), "copies"
        )
        linked_sets = self._components.join(
            set_counts.withColumnRenamed("count", "copies"), "set_id"
        )
        neighbor_counts = count_linked_rows(
            self.segments, self.prefixes, linked_sets, self.percent
        )
        partial_counts = set_counts.selectExpr("set_id", "count - 1 AS others").union(
            neighbor_counts
        )
        totals = partial_counts.groupBy("set_id").agg(F.sum("others").alias("n_links"))
        with_counts = self.members.join(
            materialize(totals, "link_counts"), "set_id", "left"
        )
        return with_counts.select("row", F.zeroifnull("n_links").alias("n_links"))

    def groups(self) -> DataFrame:
        """Return each ``row`` with its ``size`` and the ``first`` row of its connected component.

        Rows are ordered by id (nulls last), then by text hash.
        """
        labeled_rows = materialize(
            _with_component_labels(self.members, self._components), "labelled_rows"
        )
        first_row = F.min_by(
            "row", F.struct(F.col("row.doc_id").isNull(), "row")
        ).alias("first")
        first_rows = labeled_rows.filter("size > 0").groupBy("label").agg(first_row)
        grouped = labeled_rows.join(
            materialize(first_rows, "first_rows"), "label", "left"
        )
        return grouped.select("row", "size", F.coalesce("first", "row").alias("first"))

    @cached_property
    def _components(self) -> DataFrame:
        """Compute exact connected components, skipping pairs that are already connected.

        The first pass compares each set with the pivot (most likely match) of each bundle in its
        prefix, which connects a near-duplicate group in linear work. The second pass checks the
        candidates that still span two components; at least one set of each such pair is outside
        its bundle's largest component.
        """
        pivot_priority = F.struct(F.col("reach") - F.col("size"), "set_id")
        entry = F.struct("set_id", "size", "reach")
        pivots = self.prefixes.groupBy("bundle").agg(
            F.max_by(entry, pivot_priority).alias("b")
        )
        probes = self.prefixes.select("bundle", entry.alias("a"))
        pivot_pairs = probes.join(materialize(pivots, "leaders"), "bundle").filter(
            _passes_size_filter()
        )
        pivot_links = self._verified(
            pivot_pairs.selectExpr("a.set_id AS a", "b.set_id AS b").filter("a != b")
        )
        initial_components = connected_components(
            pivot_links.selectExpr("a AS source", "b AS target")
        )

        entries = materialize(
            _filter_multi_component_bundles(
                _with_component_labels(self.prefixes, initial_components)
            ),
            "divided",
        )
        candidates = _join_candidate_pairs(
            entries, entries.filter("label != main")
        ).filter("a.label = a.main OR a.label < b.label")
        edge_exprs = [
            "a.set_id AS a",
            "b.set_id AS b",
            "a.label AS source",
            "b.label AS target",
        ]
        merged_components = connected_components(
            self._verified(candidates.selectExpr(*edge_exprs))
        )
        # A component's label is one of its set ids, so the merged components also cover singletons.
        relabeled = _with_component_labels(
            initial_components.toDF("member", "set_id"), merged_components
        ).select("member", "label")
        return materialize(
            merged_components.union(relabeled).distinct().toDF("set_id", "label"),
            "components",
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct pairs (``a``, ``b``) whose total overlap meets the Jaccard threshold."""
        a_segments = self.segments.toDF("a", "a_size", "fragment", "a_weights")
        b_segments = self.segments.toDF("b", "b_size", "fragment", "b_weights")
        segment_pairs = (
            candidates.distinct()
            .join(a_segments, "a")
            .join(b_segments, ["b", "fragment"])
        )
        intersection_expr = (
            "map_zip_with(a_weights, b_weights, (bundle, x, y) -> if(x = y, x, 0))"
        )
        partial_overlaps = segment_pairs.selectExpr(
            *candidates.columns,
            "a_size + b_size AS sizes",
            f"aggregate(map_values({intersection_expr}), 0L, (total, weight) -> total + weight) AS part",
        )
        overlaps = partial_overlaps.groupBy(*candidates.columns, "sizes").agg(
            F.sum("part").alias("overlap")
        )
        matches = overlaps.filter(
            f"100 * overlap >= {self.percent} * (sizes - overlap)"
        )
        return matches.withColumn(
            "jaccard", F.expr("overlap / (sizes - overlap)")
        ).drop("sizes")


def find_near_duplicate_groups(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's lowest id) per row.

    See :class:`JaccardJoin` for how rows are linked. Rows with null or duplicate ids are processed
    normally; a component's id is null only if all its ids are. Empty input returns no rows.
    """
    groups = JaccardJoin.of(docs, words_per_shingle, percent).groups()
    return groups.selectExpr(
        "row.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def find_groups_with_link_counts(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return the output of :func:`find_near_duplicate_groups` with an ``n_links`` column.

    ``n_links`` is the exact number of other rows linked to each row. See
    :mod:`basketry.llm.link_counts` for the cost of computing it.
    """
    jaccard_join = JaccardJoin.of(docs, words_per_shingle, percent)
    with_counts = jaccard_join.groups().join(
        jaccard_join.link_counts().distinct(), "row"
    )
    return with_counts.selectExpr(
        "row.doc_id", "size AS n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep the first row, with all columns, of each group from :func:`find_near_duplicate_groups`."""
    groups = JaccardJoin.of(docs, words_per_shingle, percent).groups()
    return select_kept_documents(
        docs, groups.withColumn("kept", F.col("row") == F.col("first"))
    )


def _order_bundles_globally(
    members: DataFrame, bundles: DataFrame, percent: int
) -> DataFrame:
    """Add the suffix sum of bundle weights as ``rest`` and drop sets that share too little to link."""
    descending_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("bundle")
    )
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ordered = bundles.withColumns(
        {
            "rest": F.sum("weight").over(descending_window),
            "shared": F.sum("weight").over(full_window),
        }
    )
    with_sizes = ordered.join(
        members.groupBy("set_id").agg(F.max("size").alias("size")), "set_id"
    )
    return with_sizes.filter(f"100 * shared >= {percent} * size").drop("shared")


def _with_component_labels(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add each set's component as ``label``, defaulting to its own ``set_id`` if it has no links."""
    joined = sets.join(components.toDF("set_id", "label"), "set_id", "left")
    return joined.withColumn("label", F.coalesce("label", "set_id"))


def _filter_multi_component_bundles(prefixes: DataFrame) -> DataFrame:
    """Keep entries of multi-label bundles, adding ``n_sets`` and the most common label as ``main``."""
    label_counts = prefixes.groupBy("bundle", "label").count().groupBy("bundle")
    bundle_stats = label_counts.agg(
        F.sum("count").alias("n_sets"),
        F.max_by("label", F.struct("count", "label")).alias("main"),
        F.count("*").alias("n_labels"),
    )
    multi_label_bundles = bundle_stats.filter("n_labels > 1").drop("n_labels")
    return prefixes.join(materialize(multi_label_bundles, "divided_bundles"), "bundle")


def _join_candidate_pairs(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Join entries (``a``) to probes (``b``) on bundle, salted by block, and apply the size filter."""
    n_blocks = F.ceil(F.col("n_sets") / SETS_PER_BLOCK)
    assigned_block = F.pmod("set_id", n_blocks).alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")
    left = entries.select("bundle", assigned_block, F.struct("*").alias("a"))
    right = probes.select("bundle", all_blocks, F.struct("*").alias("b"))
    return left.join(right, ["bundle", "block"]).filter(_passes_size_filter())


def _passes_size_filter() -> Column:
    return F.expr("a.size <= b.reach AND b.size <= a.reach")
