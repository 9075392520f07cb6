"""Vectorized word splitting and hashing for text batches, without allocating a string per word.

Words and word sequences are identified by 64-bit hashes. Any two collide with probability 2^-64.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm.arrays import lengths_to_bounds, from_binary, ranges, sum_sequences

SPACE = 0x20
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 constants: the odd increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _build_translation_table(separators: str) -> bytes:
    lowercase = bytes(range(256)).lower()
    return bytes(SPACE if chr(byte) in separators else byte for byte in lowercase)


# Byte translation tables that lowercase A-Z and map word separators to spaces.
NON_WHITESPACE = _build_translation_table(string.whitespace)
LETTERS = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalpha())
)
LETTERS_AND_DIGITS = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def pad_texts(
    texts: pa.Array, before: str = "", after: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text to separate it from adjacent ones, and return the UTF-8 bytes and offsets."""
    return from_binary(
        pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
    )


def translate_bytes(data: np.ndarray, translation_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8)


def split_words(texts: pa.Array, translation_table: bytes = NON_WHITESPACE) -> Words:
    """Split texts into words on the bytes that ``translation_table`` maps to spaces."""
    data, bounds = pad_texts(texts)
    return find_words(translate_bytes(data, translation_table), bounds)


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the space-delimited words in a character array. Each text must end with a space."""
    edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    width = data.itemsize
    hashes = _hash_bytes(data.view(np.uint8), starts * width, (ends - starts) * width)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ mixed >> 30) * MIX_FACTORS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_FACTORS[1]
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each ``hashes[start:end]`` in time independent of its length."""
    bases = GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 2**64)
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64)) for base in bases
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes.view(np.uint64) * powers, out=prefix_sums[1:])
    # Dividing by the first word's power makes the hash independent of the start position.
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_counts)
    offsets = 8 * ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[word_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    hashes[long_words] += sum_sequences(
        mix64(mix64(tail_blocks) + offsets), lengths_to_bounds(tail_counts)
    )
    return mix64(hashes + lengths)
