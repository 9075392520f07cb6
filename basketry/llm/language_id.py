"""Language identification using prediction by partial matching (PPM; Cleary and Witten).

Each language has a byte-level context tree, and a text is assigned the language whose tree encodes
it in the fewest bits. The models are static, so a byte's cost depends only on the few preceding
bytes, and each distinct n-gram in a batch is looked up only once per tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import (
    lengths_to_bounds,
    ranges,
    iter_chunk_slices,
    sum_sequences,
)
from basketry.llm.corpus import sample_within_byte_limit, doc_id, valid_utf8_text
from basketry.llm.words import (
    LETTERS,
    LOW_BYTE_MASKS,
    SPACE,
    sliding_uint64,
    pad_texts,
    translate_bytes,
)

UNDETERMINED = "und"
MAX_CONTEXT_ORDER = 4
SAMPLE_BYTES = 8 << 20
MIN_SCORE = 0.5


class ContextLevel(NamedTuple):
    """Sorted contexts of one length and the n-grams that extend them, with their costs in bits."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A static PPM model with escape method C and exclusion; level ``k`` holds k-byte contexts.

    Each n-gram is packed into an integer: the lowest byte is the one to encode and the higher bytes
    are its preceding context.
    """

    levels: list[ContextLevel]

    @classmethod
    def of(cls, training_ngrams: np.ndarray, order: int) -> ContextTree:
        levels = []
        for length in range(order + 1):
            ngrams, counts = np.unique(
                training_ngrams & LOW_BYTE_MASKS[length + 1], return_counts=True
            )
            contexts, distinct_counts = np.unique(ngrams >> 8, return_counts=True)
            totals = (
                sum_sequences(counts, lengths_to_bounds(distinct_counts))
                + distinct_counts
            )
            if levels:
                backoff_indices = levels[-1].grams.searchsorted(
                    ngrams & LOW_BYTE_MASKS[length]
                )
                backoff_probs = np.exp2(-levels[-1].gram_bits[backoff_indices])
            else:
                backoff_probs = np.full(len(ngrams), 1 / 256)
            # An escape excludes the bytes seen in this context, so renormalize the lower order.
            remaining_mass = 1 - sum_sequences(
                backoff_probs, lengths_to_bounds(distinct_counts)
            )
            escape_bits = -np.log2(distinct_counts / totals / remaining_mass)
            gram_bits = -np.log2(counts / np.repeat(totals, distinct_counts))
            levels.append(ContextLevel(contexts, escape_bits, ngrams, gram_bits))
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bit cost of each n-gram's last byte, backing off from the longest context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & LOW_BYTE_MASKS[length + 1]
            found, indices = _lookup_sorted(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[indices]
            pending = pending[~found]
            is_escape, indices = _lookup_sorted(level.contexts, suffixes[~found] >> 8)
            bits[pending[is_escape]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one context tree per training language."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's size in bits: one column per language, then the uncompressed size."""
        ngrams, bounds = extract_byte_ngrams(texts, self.order)
        codes, unique_ngrams = pd.factorize(ngrams, sort=True)
        language_bits = [
            sum_sequences(tree.code_lengths(unique_ngrams)[codes], bounds)
            for tree in self.trees.values()
        ]
        return np.column_stack([*language_bits, 8.0 * np.diff(bounds)])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.trees:
            bits = self.code_lengths(texts)[has_letter]
            odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
            labels[has_letter] = np.array(list(self.trees), object)[
                bits[:, :-1].argmin(axis=1)
            ]
            scores[has_letter] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def prediction(self) -> Column:
        """Return a struct column with each document's ``lang_pred`` and ``score``."""

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.predict(texts[rows]) for rows in iter_chunk_slices(texts)]
            )

        return F.arrow_udf(predict, "lang_pred string, score double")(valid_utf8_text())


def fit_language_identifier(
    docs: DataFrame, order: int = MAX_CONTEXT_ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageIdentifier:
    """Fit a model per non-null ``lang`` on full texts totaling at most ``sample_bytes``.

    ``order`` is the maximum context length in bytes and must not exceed 7. Texts are deduplicated,
    and those without letters are excluded.
    """
    examples = docs.select(
        F.col("lang").cast("string").alias("label"), valid_utf8_text()
    )
    sample = sample_within_byte_limit(
        examples.where(F.col("text").rlike(r"\p{L}")), sample_bytes
    )
    trees = {}
    for language in sorted(set(sample["label"].to_pylist())):
        texts = sample.filter(pc.field("label") == language)["text"].combine_chunks()
        trees[language] = ContextTree.of(extract_byte_ngrams(texts, order)[0], order)
    return LanguageIdentifier(trees, order)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row's full text, regardless of id.

    The score is the language's probability relative to the other languages and a no-language
    baseline, so text in an unknown script scores near 0. Ties are broken by language name. The
    result is ``und`` with a score of 0 if the text is null or has no letters, or if the identifier
    has no trained languages.
    """
    return docs.select(doc_id(), identifier.prediction().alias("best")).select(
        "doc_id", "best.*"
    )


def keep_identified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents whose language score exceeds ``min_score``, preserving all columns.

    If the identifier has no trained languages, only texts without letters are dropped.
    """
    if not identifier.trees:
        return docs.where(valid_utf8_text().rlike(r"\p{L}"))
    return docs.where(identifier.prediction()["score"] > min_score)


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte of normalized text, along with the bounds of each text.

    Words are lowercased and each is followed by one space. ASCII digits and punctuation carry
    little language signal, so they only act as separators. Texts are left-padded with spaces to
    provide the initial context.
    """
    data, bounds = pad_texts(pc.utf8_lower(texts), before=" " * order)
    data = translate_bytes(data, LETTERS)
    is_encoded = data != SPACE
    is_encoded[1:] |= is_encoded[:-1].copy()
    keep_mask = is_encoded.copy()
    keep_mask[ranges(bounds[:-1], np.full(len(texts), order))] = True
    ngrams = sliding_uint64(data[keep_mask], ">")[
        np.flatnonzero(is_encoded[keep_mask]) - order
    ]
    return ngrams >> 8 * (7 - order), lengths_to_bounds(
        sum_sequences(is_encoded, bounds, np.int64)
    )


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in ``sorted_keys`` and the indices of the matching keys."""
    indices = np.minimum(sorted_keys.searchsorted(queries), len(sorted_keys) - 1)
    found = sorted_keys[indices] == queries
    return found, indices[found]
