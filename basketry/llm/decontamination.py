"""Detect benchmark items in documents, including variants with different numbers, names and units.

Word windows from the item templates are hash-joined with those from the documents; a bounded-size
Bloom filter prunes most document windows before the join. Matches at the same offset form an
alignment, which counts only if its slots are consistent: a value repeated on one side must also be
repeated on the other.

A span of mostly placeholders would match any list of names or numbers, so an alignment must also be
*informative*: with eight-word windows, it needs three words that are not placeholders or that match
literally. An item with fewer non-placeholder words is therefore only found with its original values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import lengths_to_bounds, chunks, ranges, to_lists
from basketry.llm.corpus import (
    ROW_KEY_SCHEMA,
    row_key,
    valid_utf8_text,
    exclude_documents,
)
from basketry.llm.question_templates import Canonicaliser, Templates
from basketry.llm.words import hash_runs
from basketry.sources.scratch import materialize

WINDOW_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, n_words bigint, window bigint, place bigint, width bigint, "
    "slots array<bigint>, start bigint, end bigint"
)
# Each window sets three bits in one 64-bit block of the Bloom filter, which is capped at 64 MB.
MOST_FILTER_CELLS = 1 << 23
BLOOM_CELLS_PER_WINDOW = 4
BLOOM_HASH_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Matching windows must cover at least ``min_words`` of the item's words, or all of them. Items
    shorter than ``window`` form a single window; those shorter than ``min_item_words`` are skipped
    as too common to indicate contamination. ``min_consistency`` is the minimum fraction of repeated
    slot values that must repeat on both sides.
    """

    window: int = 8
    min_words: int = 13
    min_item_words: int = 5
    min_consistency: float = 0.7


def check_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the largest leak for each input row.

    See :func:`find_leaks` for the leak columns.
    """
    detail_columns = [
        "item_id",
        "matched_words",
        "coverage",
        "changed_slots",
        "start",
        "end",
    ]
    largest_leak = F.max_by(
        F.struct(*detail_columns), F.struct("matched_words", *detail_columns)
    )
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy("row")
    leaks_by_doc = leaks_by_doc.agg(
        F.count("*").alias("n_items"), largest_leak.alias("leak")
    )
    docs_with_leaks = docs.select(row_key()).join(
        materialize(leaks_by_doc, "leaks"), "row", "left"
    )
    return docs_with_leaks.select(
        "row.doc_id",
        F.col("leak").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "leak.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    contaminated_keys = find_leaks(docs, benchmark, rule).select("row").distinct()
    return exclude_documents(docs, materialize(contaminated_keys, "leaking"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Pair each document's ``row`` key with every ``item_id`` whose ``text`` it leaks.

    ``matched_words`` and ``coverage`` measure how much of the item matched, ``changed_slots`` counts
    its substituted words, and ``start`` and ``end`` give the character span of the matches in the
    document. Texts are searched in full. Null or empty text produces no matches, as does an empty
    table on either side. Ids may be null, and duplicate rows in either table count once.
    """
    canonicaliser = Canonicaliser()
    item_docs = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    item_windows = materialize(
        _extract_item_windows(item_docs, canonicaliser, rule), "item_windows"
    )
    doc_windows = materialize(
        _extract_candidate_windows(docs, canonicaliser, item_windows),
        "document_windows",
    )
    alignments = _align_matches(_match_windows(doc_windows, item_windows))
    consistent = alignments.filter(
        f"shared_repeats >= {rule.min_consistency} * repeats"
    )

    matched_words = consistent.withColumn("item_place", F.explode("item_places"))
    leaks = matched_words.groupBy("row", "item_row", "item_n_words").agg(
        F.count_distinct("item_place").alias("matched_words"),
        F.max("changed_slots").alias("changed_slots"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return leaks.filter(
        f"matched_words >= least(item_n_words, {rule.min_words})"
    ).select(
        "row",
        F.col("item_row.doc_id").alias("item_id"),
        "matched_words",
        (F.col("matched_words") / F.col("item_n_words")).alias("coverage"),
        "changed_slots",
        "start",
        "end",
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document and item windows on their hash, adding their position offset as ``shift``.

    Placeholder-only windows would match every pair of lists at every offset, so they are only
    joined at offsets where another window already matches.
    """
    item_columns = [
        f"{name} AS item_{name}" for name in ("row", "n_words", "place", "slots")
    ]
    all_placeholders = F.forall("slots", lambda value: value.isNotNull())
    anchors = doc_windows.join(
        item_windows.filter(~all_placeholders).selectExpr("window", *item_columns),
        "window",
    )
    anchors = anchors.withColumn("shift", F.col("place") - F.col("item_place"))
    offsets = anchors.select("row", "item_row", "shift").distinct()
    expected = offsets.join(
        item_windows.filter(all_placeholders).selectExpr("window", *item_columns),
        "item_row",
    )
    expected = expected.withColumn("place", F.col("item_place") + F.col("shift"))
    return anchors.unionByName(
        doc_windows.filter(all_placeholders).join(expected, ["row", "window", "place"])
    )


def _align_matches(matches: DataFrame) -> DataFrame:
    """Return the matched item positions and slot repetition counts of each informative alignment.

    Each offset is evaluated twice, with all its windows and with only the individually informative
    ones, so that an inconsistent list of values does not mask an adjacent copied passage.
    """
    group_keys = ["row", "item_row", "item_n_words", "width", "shift"]
    is_informative = _is_informative(
        F.size(F.filter("slots", lambda value: value.isNull()))
    )
    exploded = matches.withColumn("telling", is_informative).select(
        "*", F.posexplode("slots").alias("step", "value")
    )
    words = exploded.groupBy(
        *group_keys,
        (F.col("item_place") + F.col("step")).alias("item_place"),
        "value",
        F.get("item_slots", "step").alias("item_value"),
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.bool_or("telling").alias("telling"),
    )
    variants = words.withColumn("whole", F.explode(F.lit([True, False]))).filter(
        "whole OR telling"
    )
    value_pair = F.when(F.col("value").isNotNull(), F.struct("value", "item_value"))
    n_values, n_item_values, n_pairs = (
        F.size(F.collect_set(column)) for column in ("value", "item_value", value_pair)
    )
    # An alignment has at most one row for each word of its item.
    alignments = variants.groupBy(*group_keys, "whole").agg(
        F.collect_list("item_place").alias("item_places"),
        F.count_if(F.col("value").isNull()).alias("plain_words"),
        (F.count("value") - F.least(n_values, n_item_values)).alias("repeats"),
        (F.count("value") - n_pairs).alias("shared_repeats"),
        F.count_if(F.col("value") != F.col("item_value")).alias("changed_slots"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return alignments.filter(_is_informative(F.col("plain_words")))


def _is_informative(literal_word_count: Column) -> Column:
    return 2 * literal_word_count + 2 >= F.col("width")


def _extract_item_windows(
    items: DataFrame, canonicaliser: Canonicaliser, rule: LeakRule
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            templates = canonicaliser.templates(chunk["text"])
            lengths = np.diff(templates.words.bounds)
            widths = np.minimum(lengths, rule.window)
            window_counts = np.where(
                lengths >= rule.min_item_words, lengths - widths + 1, 0
            )
            starts = ranges(templates.words.bounds[:-1], window_counts)
            ends = starts + np.repeat(widths, window_counts)
            for is_literal in (True, False):
                hashes = _hash_windows(templates, is_literal, starts, ends)
                yield _build_window_batch(
                    chunk, templates, is_literal, hashes, starts, ends
                )

    return items.select(row_key(), valid_utf8_text()).mapInArrow(
        extract_windows, WINDOW_SCHEMA
    )


def _extract_candidate_windows(
    docs: DataFrame, canonicaliser: Canonicaliser, item_windows: DataFrame
) -> DataFrame:
    """Extract the document windows that may match an item window, using a Bloom filter."""
    widths = [width for (width,) in item_windows.select("width").distinct().collect()]
    bloom_filter = _build_bloom_filter(item_windows)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            templates = canonicaliser.templates(chunk["text"])
            bounds = templates.words.bounds
            for width in widths:
                starts = ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))
                has_anchor = np.zeros(len(chunk), bool)
                for is_literal in (True, False):
                    hashes = _hash_windows(
                        templates, is_literal, starts, starts + width
                    )
                    hits = _probe_bloom_filter(bloom_filter, hashes)
                    # Skip documents with placeholder-only hits: there is no alignment to extend.
                    doc_indices = bounds.searchsorted(starts[hits], "right") - 1
                    is_slot = templates.is_slot[starts[hits, None] + np.arange(width)]
                    has_anchor[doc_indices[is_literal | ~is_slot.all(axis=1)]] = True
                    hits = hits[has_anchor[doc_indices]]
                    spans = starts[hits], starts[hits] + width
                    yield _build_window_batch(
                        chunk, templates, is_literal, hashes[hits], *spans
                    )

    return docs.select(row_key(), valid_utf8_text()).mapInArrow(
        extract_windows, WINDOW_SCHEMA
    )


def _hash_windows(
    templates: Templates, is_literal: bool, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each window, inverting literal hashes to keep them distinct from template hashes."""
    if is_literal:
        return ~hash_runs(templates.words.hashes, starts, ends)
    return hash_runs(templates.hashes, starts, ends)


def _build_window_batch(
    chunk: pa.RecordBatch,
    templates: Templates,
    is_literal: bool,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of windows whose ``slots`` hold each slot's hash, and null for other words."""
    words = templates.words
    word_indices = ranges(starts, ends - starts)
    doc_indices = words.bounds.searchsorted(starts, "right") - 1
    slot_values = pa.array(
        words.hashes[word_indices], mask=is_literal | ~templates.is_slot[word_indices]
    )
    return pa.record_batch(
        {
            "row": chunk["row"].take(doc_indices),
            "n_words": np.diff(words.bounds)[doc_indices],
            "window": hashes,
            "place": starts - words.bounds[doc_indices],
            "width": ends - starts,
            "slots": to_lists(slot_values, lengths_to_bounds(ends - starts)),
            "start": words.starts[starts] - templates.text_starts[doc_indices],
            "end": words.ends[ends - 1] - templates.text_starts[doc_indices],
        }
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    num_blocks = min(
        MOST_FILTER_CELLS,
        1 << (BLOOM_CELLS_PER_WINDOW * item_windows.count()).bit_length(),
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
        for shift in BLOOM_HASH_SHIFTS
    )
    by_block = item_windows.groupBy(
        F.col("window").bitwiseAND(num_blocks - 1).alias("cell")
    )
    nonzero_blocks = by_block.agg(F.expr(f"bit_or({bitmask}) AS bits")).toArrow()
    bloom_filter = np.zeros(num_blocks, np.int64)
    bloom_filter[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bits are all set in the Bloom filter."""
    indices = np.arange(len(hashes))
    blocks = bloom_filter[hashes & len(bloom_filter) - 1]
    for shift in BLOOM_HASH_SHIFTS:
        hits = np.flatnonzero(blocks >> (hashes >> shift & 63) & 1)
        indices = indices[hits]
        blocks = blocks[hits]
        hashes = hashes[hits]
    return indices
