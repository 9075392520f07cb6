"""Encode text to token ids with a ``tokenizers`` file, caching encoded words on each worker.

A byte-level BPE tokenizer pre-tokenizes text with a regex and never merges across those splits.
Text can therefore be split wherever the regex is guaranteed to split, and concatenating the pieces'
ids gives the same result as encoding the full text. Other tokenizer types receive unsplit texts.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from basketry.llm.arrays import chunks, from_binary, iter_chunk_slices, to_binary
from basketry.llm.words import translate_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each lookup scans the whole cache, so lookup batches are larger than output batches.
BYTES_PER_LOOKUP = 4 << 20
BYTES_PER_RESULT = 1 << 20
# Large enough for well over a million words and their token ids.
CACHE_BYTES = 48 << 20
UNSURE, NOT_BLANK, LETTER = range(3)
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
WHITESPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer definition and the end-of-document token id."""

    shared: Broadcast[dict]
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, end_id: int, path: str | None = None
    ) -> Encoder:
        """Load a local tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
        file_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        return cls(
            spark.sparkContext.broadcast(
                {"file": file_path.read_text(encoding="utf-8")}
            ),
            end_id,
        )

    def largest_id(self) -> int:
        return max(
            self.end_id,
            *Tokenizer.from_str(self.shared.value["file"]).get_vocab().values(),
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield row chunks with the flattened token ids of ``text`` and their per-row offsets."""
        # Workers reuse their copy of a broadcast value, so state stored in it persists across tasks.
        worker_state = self.shared.value
        for chunk in chunks(batches, limit=BYTES_PER_LOOKUP):
            if "tokenizer" not in worker_state:
                worker_state["tokenizer"] = _CachingTokenizer(worker_state["file"])
            pieces, text_bounds = worker_state["tokenizer"].encode(chunk["text"])
            for rows in iter_chunk_slices(chunk["text"], BYTES_PER_RESULT):
                row_bounds = text_bounds[rows.start : rows.stop + 1]
                encoded = pieces[row_bounds[0] : row_bounds[-1]].dictionary_decode()
                ids, piece_bounds = from_binary(encoded, np.uint32)
                bounds = piece_bounds[row_bounds - row_bounds[0]]
                terminated_ids = np.insert(ids, bounds[1:], self.end_id)
                yield chunk[rows], terminated_ids, bounds + np.arange(len(bounds))
            pa.default_memory_pool().release_unused()


class _CachingTokenizer:
    """Tokenizer that caches the first pieces it sees, usually the frequent ones, in Arrow arrays."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._may_cut = _is_plain_byte_level(self._tokenizer)
        self._needs, self._endings = _build_split_rules(self._tokenizer)
        self._sign_of_byte = _build_byte_alphabet()
        self._cache = self._learned(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return each piece's token ids as bytes, and the offsets that group pieces by text."""
        data, bounds = from_binary(texts)
        split_points = self._cuts(data, bounds) if self._may_cut else np.unique(bounds)
        pieces = to_binary(data, split_points).dictionary_encode()
        encoded = pa.DictionaryArray.from_arrays(
            pieces.indices, self._looked_up(pieces.dictionary)
        )
        return encoded, split_points.searchsorted(bounds)

    def _looked_up(self, unique_pieces: pa.Array) -> pa.Array:
        hits = self._cache.filter(pc.is_in(self._cache["piece"], unique_pieces))
        misses = self._learned(
            unique_pieces.filter(pc.invert(pc.is_in(unique_pieces, hits["piece"])))
        )
        if len(misses) and self._cache.nbytes + misses.nbytes <= CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, misses])
        lookup = pa.concat_tables([hits, misses])
        return (
            lookup["ids"]
            .take(pc.index_in(unique_pieces, lookup["piece"]))
            .combine_chunks()
        )

    def _learned(self, pieces: pa.Array) -> pa.Table:
        ids = [
            array("I", self._ids(piece)).tobytes() for piece in pieces.to_numpy(False)
        ]
        return pa.table({"piece": pieces, "ids": pa.array(ids, pa.binary())})

    def _ids(self, piece: bytes) -> list[int]:
        text = piece.decode()
        # Skip the regex for a run of letters: it never splits one, and costs more than BPE merging.
        if self._may_cut and text.removeprefix(" ").isalpha():
            byte_chars = piece.decode("latin-1").translate(self._sign_of_byte)
            return [token.id for token in self._merge(byte_chars)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        required_classes = translate_bytes(data[2:], self._needs)
        candidates = np.flatnonzero(required_classes != UNSURE)
        preceding_bytes = data[candidates].astype(np.uint16) << 8 | data[1:][candidates]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[2:][candidates] = (
            self._endings[preceding_bytes] >= required_classes[candidates]
        )
        is_split[bounds] = True
        return np.flatnonzero(is_split)


def _build_byte_alphabet() -> str:
    """Map bytes to characters: visible bytes to themselves, the rest to substitutes in order."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 0xFF))
    return "".join(
        char if char in alphabet else next(substitutes) for char in map(chr, range(256))
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    visible_chars = set(string.printable) - set(string.whitespace)
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not model.dropout
        and all(
            set(token.content) <= visible_chars
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_split_rules(tokenizer: Tokenizer) -> tuple[bytes, np.ndarray]:
    """Return the character class required before each byte to split, and each byte pair's class.

    The regex always splits before whitespace that follows non-whitespace, and before punctuation
    that follows a letter. Punctuation used in added tokens such as ``<|endoftext|>`` is excluded.
    """
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    required_classes = np.full(256, UNSURE, np.uint8)
    required_classes[list(b" \t\r\n")] = NOT_BLANK
    required_classes[
        [ord(char) for char in string.punctuation if char not in added_chars]
    ] = LETTER

    suffix_classes = np.full((256, 256), UNSURE, np.uint8)
    suffix_classes[:, ord("!") :] = NOT_BLANK
    suffix_classes[WHITESPACE_PENULTIMATE_BYTES, 0x80:] = UNSURE
    suffix_classes[:, list(string.ascii_letters.encode())] = LETTER
    for letter in filter(str.isalpha, map(chr, range(ord("À"), ord("ſ")))):
        suffix_classes[tuple(letter.encode())] = LETTER
    return required_classes.tobytes(), suffix_classes.ravel()
