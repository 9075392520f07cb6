"""Normalise texts into templates by replacing numbers, units and names with typed placeholders.

"Ann walks 3 miles" and "Omar walks 12 km" have the same template. Punctuation and whitespace are
ignored. Every capitalised word is treated as a name, since a name may start a sentence. The
lowercased literal text is therefore kept too, to match duplicates with different capitalisation.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm.arrays import lengths_to_bounds
from basketry.llm.words import SPACE, Words, pad_texts, mix64, find_words

PLAIN, NUMBER, UNIT, NAME = range(4)
# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
"""
# Common units of length, mass, volume, time, speed, currency and proportion.
UNIT_WORDS = """
    mm cm km meter meters metre metres centimeter centimeters kilometer kilometers
    inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph cent cents dollar dollars euro euros percent degree degrees
"""
# Covers the Basic Multilingual Plane. Characters outside it, mostly symbols, are word separators.
CHAR_TABLE_SIZE = 1 << 16


class Templates(NamedTuple):
    """Words with their character offsets, placeholder mask and template hashes."""

    words: Words
    is_slot: np.ndarray
    hashes: np.ndarray
    text_starts: np.ndarray


class Canonicaliser:
    """Converts texts to templates using precomputed lookup tables."""

    def __init__(self, number_words: str = NUMBER_WORDS, unit_words: str = UNIT_WORDS):
        chars = list(map(chr, range(CHAR_TABLE_SIZE)))
        is_word_char = [unicodedata.category(char)[0] in "LMN" for char in chars]
        lowercase_codes = [ord(char.lower()[0]) for char in chars]
        self._folded = np.where(is_word_char, lowercase_codes, SPACE).astype(np.uint16)
        is_digit, is_upper = (
            list(map(predicate, chars)) for predicate in (str.isdigit, str.isupper)
        )
        self._kind_by_initial = np.select([is_digit, is_upper], [NUMBER, NAME]).astype(
            np.int8
        )
        vocab = self._words(pa.array([number_words, unit_words]))[0]
        kinds = pd.Series(
            np.repeat([NUMBER, UNIT], np.diff(vocab.bounds)), vocab.hashes
        )
        self._listed = kinds[~kinds.index.duplicated()]

    def templates(self, texts: pa.Array) -> Templates:
        words, characters, bounds = self._words(texts)
        kinds = self._kind_by_initial[characters[words.starts]]
        vocab_idx = self._listed.index.get_indexer(words.hashes)
        kinds[vocab_idx >= 0] = self._listed.to_numpy()[vocab_idx[vocab_idx >= 0]]
        placeholders = mix64(np.arange(NAME + 1))[kinds]
        is_slot = kinds != PLAIN
        return Templates(
            words, is_slot, np.where(is_slot, placeholders, words.hashes), bounds[:-1]
        )

    def _words(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        joined_text = pad_texts(texts)[0].tobytes().decode()
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        characters = np.minimum(code_points, CHAR_TABLE_SIZE - 1).astype(np.uint16)
        case_folded = self._folded.take(characters)
        # A period or comma between digits is part of the number.
        separator_idx = np.flatnonzero(
            (characters == ord(".")) | (characters == ord(","))
        )
        for offset in (-1, 1):
            separator_idx = separator_idx[
                self._kind_by_initial[characters[separator_idx + offset]] == NUMBER
            ]
        case_folded[separator_idx] = characters[separator_idx]
        bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy() + 1)
        return find_words(case_folded, bounds), characters, bounds
