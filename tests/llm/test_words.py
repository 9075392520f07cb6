"""Hashes identify words and n-grams regardless of their position in a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.arrays import iter_chunk_slices
from basketry.llm.words import hash_runs, split_words
from tests.llm.corpora import split_ascii_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé\x00  \n\x0b", max_size=40), max_size=6))
def test_hashes_match_if_and_only_if_words_match(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_ascii_words(text)]
    assert np.diff(actual.bounds).tolist() == [
        len(split_ascii_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_ngram_hash_is_position_independent_and_order_sensitive():
    def hash_trigram(text, start):
        hashes = split_words(pa.array([text])).hashes
        return hash_runs(hashes, np.array([start]), np.array([start + 3]))[0]

    assert (
        hash_trigram("a b c", 0)
        == hash_trigram("x y A b  c z z z", 2)
        != hash_trigram("b a c", 0)
    )


def test_chunk_slices_preserve_text_boundaries_and_order():
    texts = pa.array(["aa", "", "b" * 9, "c", "", "dddd", ""])
    assert list(iter_chunk_slices(texts, 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
        slice(6, 7),
    ]
    assert not list(iter_chunk_slices(texts[:0]))
