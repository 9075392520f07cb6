"""Deduplicate passages using sliding sentence spans, as in the C4 corpus (Raffel et al.).

Every span in the corpus is hashed. The first occurrence is kept and the sentences of all others are
removed. Duplicates are found by grouping and joining only hashes and offsets; the text is shuffled
once, to join it with the ranges to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import (
    lengths_to_bounds,
    chunks,
    from_binary,
    sum_sequences,
    to_binary,
    to_lists,
)
from basketry.llm.corpus import ROW_KEY_SCHEMA, row_key, valid_utf8_text
from basketry.llm.words import (
    NON_WHITESPACE,
    Words,
    pad_texts,
    hash_runs,
    translate_bytes,
    find_words,
)
from basketry.sources.scratch import materialize

SENTENCE_TERMINATORS = list(b".!?")
CLOSING_PUNCTUATION = list(b"\"')]")
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, spans array<struct<span: bigint, again: boolean, start: int, end: int>>"
CLEANED_DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, removed_bytes bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as the shortest window with at least this many ``sentences`` and ``words``.

    Spans extend forwards and backwards from every sentence, so a repeated passage is fully covered.
    The word minimum prevents false matches on short sentences. Beyond its first sentence, a span is
    truncated to ``enough_words`` for comparison and covers only the sentences fully within that
    limit. A passage twice that long is therefore detected even if it starts and ends mid-sentence,
    provided it contains a complete sentence.
    """

    sentences: int = 3
    words: int = 18
    enough_words: int = 25


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_bytes`` and ``removed_spans``.

    Removed spans are UTF-8 byte ranges in the original text. A sentence ends at the end of a line
    or at a word ending in ``.``, ``!`` or ``?``. Matching ignores whitespace differences and ASCII
    case. The earliest occurrence in the document with the lowest id (nulls last) is kept; rows
    sharing that id each keep their own. Null text is treated as empty, long texts are not
    truncated, and empty input returns no rows.
    """

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, chunks(batches))

    ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")
    removals = find_repeated_spans(docs, rule).groupBy("row").agg(ranges)
    joined = docs.select(row_key(), valid_utf8_text()).join(
        materialize(removals, "cuts"), "row", "left"
    )
    return joined.select("row.doc_id", "text", "cuts").mapInArrow(
        clean_batches, CLEANED_DOCUMENT_SCHEMA
    )


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each duplicate span's ``row``, ``start``, ``end`` and original ``first_doc_id``."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                {"row": chunk["row"], "spans": _extract_spans(chunk["text"], rule)}
            )

    # Hashing the spans twice is cheaper than materializing them.
    hashed = docs.select(row_key(), valid_utf8_text()).mapInArrow(
        hash_spans, SPAN_SCHEMA
    )
    spans = hashed.select("row", F.inline("spans"))
    counts = spans.groupBy("span").agg(
        F.min("row.doc_id").alias("first_doc_id"), F.count("*").alias("uses")
    )
    repeated_hashes = materialize(
        counts.where("uses > 1").drop("uses"), "repeated_spans"
    )
    duplicates = spans.join(repeated_hashes, "span").where(
        "again OR NOT row.doc_id <=> first_doc_id"
    )
    return duplicates.select("row", "start", "end", "first_doc_id")


def _extract_spans(texts: pa.Array, rule: SpanRule) -> pa.Array:
    """Return each text's spans with their hash, within-text duplicate flag and byte range."""
    data, text_bounds = pad_texts(texts)
    words = find_words(translate_bytes(data, NON_WHITESPACE), text_bounds)
    sentence_bounds = _find_sentence_bounds(data, words)
    starts, ends = _get_span_word_ranges(sentence_bounds, rule)
    text_idx = words.bounds.searchsorted(starts, "right") - 1
    within_text = ends <= words.bounds[text_idx + 1]
    text_idx = text_idx[within_text]
    starts = starts[within_text]
    ends = ends[within_text]

    first_word = sentence_bounds[sentence_bounds.searchsorted(starts)]
    next_word = sentence_bounds[sentence_bounds.searchsorted(ends, "right") - 1]
    # Include each sentence's trailing whitespace, up to the end of its text.
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[next_word], text_bounds[text_idx + 1] - 1
    )
    byte_ranges = (
        np.array([words.starts[first_word], byte_ends]) - text_bounds[text_idx]
    ).astype(np.int32)
    hashes = hash_runs(words.hashes, starts, ends)
    fields = [hashes, pd.Index(hashes + text_idx).duplicated(), *byte_ranges]
    spans = pa.StructArray.from_arrays(fields, ["span", "again", "start", "end"])
    return to_lists(spans, text_idx.searchsorted(np.arange(len(text_bounds))))


def _find_sentence_bounds(data: np.ndarray, words: Words) -> np.ndarray:
    """Return the sentence boundaries as word indices."""
    has_closing_punct = np.isin(data[words.ends - 1], CLOSING_PUNCTUATION)
    is_boundary = np.append(
        True, np.isin(data[words.ends - 1 - has_closing_punct], SENTENCE_TERMINATORS)
    )
    is_boundary[words.starts.searchsorted(np.flatnonzero(data == ord("\n")))] = True
    return np.flatnonzero(is_boundary)


def _get_span_word_ranges(
    bounds: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct spans as sorted word index ranges, ignoring text boundaries."""

    def find_span_ends(edges: np.ndarray) -> np.ndarray:
        span_starts = edges[:-1]
        padded_edges = np.append(edges, np.iinfo(edges.dtype).max)
        min_end_idx = np.arange(len(span_starts)) + rule.sentences
        full_ends = padded_edges.take(
            np.maximum(min_end_idx, edges.searchsorted(span_starts + rule.words)),
            mode="clip",
        )
        return np.maximum(
            np.minimum(full_ends, span_starts + rule.enough_words), edges[1:]
        )

    starts = np.concatenate([bounds[:-1], -find_span_ends(-bounds[::-1])])
    ends = np.concatenate([find_span_ends(bounds), bounds[:0:-1]])
    spans = np.sort((starts << 32 | ends)[starts >= 0])
    spans = spans[np.diff(spans, prepend=-1) != 0]
    return spans >> 32, spans & 0xFFFFFFFF


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = from_binary(chunk["text"])
    text_idx = chunk["cuts"].value_parent_indices().to_numpy()
    removals = chunk["cuts"].flatten()
    # Leave a one-byte gap between texts so ranges from adjacent texts do not merge.
    offsets = bounds[text_idx] + text_idx
    starts = offsets + removals.field("start").to_numpy()
    max_ends = np.maximum.accumulate(
        np.append(-1, offsets + removals.field("end").to_numpy())
    )
    group_starts = np.flatnonzero(starts > max_ends[:-1])
    text_idx = text_idx[group_starts]
    offsets = offsets[group_starts]
    starts, ends = (
        starts[group_starts],
        max_ends[np.append(group_starts, len(starts))[1:]],
    )

    edges = np.column_stack([starts - text_idx, ends - text_idx]).ravel()
    run_lengths = np.diff(edges, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_bounds = text_idx.searchsorted(np.arange(len(bounds)))
    removed_bytes = sum_sequences(ends - starts, span_bounds)
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": to_binary(
                data[keep_mask], bounds - lengths_to_bounds(removed_bytes)
            ).cast(pa.string()),
            "removed_bytes": removed_bytes,
            "removed_spans": to_lists(merged_spans, span_bounds),
        }
    )
