"""Pack documents into training sequences in Hilbert curve order.

Each document's token counts are reduced to a few dimensions by a hash-based random projection. The
Hilbert curve preserves locality in that space, so similar documents get nearby keys. Documents are
sorted by key, concatenated and split into fixed-length sequences; only the last one needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import (
    lengths_to_bounds,
    chunks,
    from_binary,
    get_parent_indices,
    ranges,
    sum_sequences,
    to_binary,
)
from basketry.llm.corpus import doc_id, valid_utf8_text
from basketry.llm.tokenizing import Encoder
from basketry.llm.words import mix64
from basketry.operators.scans import Scan, block_scan
from basketry.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
DIMENSIONS = 6
KEY_BITS = 62
# With this scale factor the logistic function is within 0.01 of the standard normal CDF.
LOGISTIC_SCALE = 1.702
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_key bigint"
)


def pack_in_hilbert_order(
    docs: DataFrame,
    encoder: Encoder,
    seq_length: int = SEQUENCE_LENGTH,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``seq_length`` tokens without gaps.

    Each piece holds ``length`` token ``ids`` (little-endian uint32 values in one byte string). It
    begins at ``start`` in its document and at ``offset`` in its ``sequence_id``. A null or empty
    text encodes to just the end token. Every row is packed, including those with null or duplicate
    ids. Key ties are broken by id, then by text hash, so the result is independent of partitioning.
    Empty input returns no pieces.
    """
    id_dtype = np.min_scalar_type(encoder.largest_id())
    encoded = _encode_documents(docs, encoder, id_dtype, dimensions)
    # `number` is only a join key between rows and their offsets; materializing makes it stable.
    encoded = materialize(
        encoded.withColumn("number", F.monotonically_increasing_id()), "tokens"
    )
    sort_keys = ["curve_key", "doc_id", "text_hash", "number"]
    prefix_sum = Scan([], sort_keys, running={"stream_end": F.col("doc_tokens")})
    offsets = block_scan(encoded.select(*sort_keys, "doc_tokens"), prefix_sum)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(chunk, id_dtype, seq_length)
            for chunk in chunks(batches, "ids")
        )

    with_offsets = encoded.join(offsets.select("number", "stream_end"), "number")
    return with_offsets.select("doc_id", "curve_key", "stream_end", "ids").mapInArrow(
        split_documents, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, seq_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("n_tokens")
    )
    pad_hex = F.lit(pad_id.to_bytes(4, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, seq_length - F.col("n_tokens")))
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def project_documents(
    ids: np.ndarray, bounds: np.ndarray, dimensions: int
) -> np.ndarray:
    """Project non-empty documents into the unit cube, returning one row per dimension.

    Each document is represented by the L2-normalized square roots of its token counts. The bits of
    a token's hash determine its sign in each dimension, so the coordinates are approximately
    standard normal before the logistic transform.
    """
    lengths = np.diff(bounds)
    doc_token_keys, counts = np.unique(
        get_parent_indices(lengths) << 32 | ids, return_counts=True
    )
    key_bounds = doc_token_keys.searchsorted(np.arange(len(bounds)) << 32)
    hashes = mix64((doc_token_keys & 0xFFFFFFFF) + 1)
    weights = np.sqrt(counts)
    positive_sums = [
        sum_sequences(weights * (hashes >> bit & 1), key_bounds)
        for bit in range(dimensions)
    ]
    coordinates = (
        2 * np.array(positive_sums) - sum_sequences(weights, key_bounds)
    ) / np.sqrt(lengths)
    return 1 / (1 + np.exp(-LOGISTIC_SCALE * coordinates))


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each column's Hilbert index on a grid of ``2 ** bits`` cells per side (Skilling)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits of the axes, most significant first, gives the key's Gray code.
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _encode_documents(
    docs: DataFrame, encoder: Encoder, id_dtype: np.dtype, dimensions: int
) -> DataFrame:
    bits = KEY_BITS // dimensions

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, bounds in encoder.encode(batches):
            cells = (project_documents(ids, bounds, dimensions) * 2**bits).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "curve_key": compute_hilbert_keys(
                        np.minimum(cells, 2**bits - 1), bits
                    ),
                    "doc_tokens": np.diff(bounds),
                    "ids": to_binary(ids.astype(id_dtype), bounds),
                }
            )

    texts = docs.select(doc_id(), valid_utf8_text()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    return texts.mapInArrow(
        encode_partition,
        "doc_id bigint, text_hash bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )


def _split_into_pieces(
    batch: pa.RecordBatch, id_dtype: np.dtype, seq_length: int
) -> pa.RecordBatch:
    ids, bounds = from_binary(batch["ids"], id_dtype)
    ends = batch["stream_end"].to_numpy()
    starts = ends - np.diff(bounds)
    piece_counts = (ends - 1) // seq_length - starts // seq_length + 1
    doc_indices = get_parent_indices(piece_counts)
    sequence_ids = ranges(starts // seq_length, piece_counts)
    piece_starts = np.maximum(starts[doc_indices], sequence_ids * seq_length)
    piece_lengths = (
        np.minimum(ends[doc_indices], (sequence_ids + 1) * seq_length) - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - starts[doc_indices],
            "length": piece_lengths,
            "ids": to_binary(ids.astype("<u4"), lengths_to_bounds(piece_lengths)),
            "doc_tokens": np.diff(bounds)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % seq_length,
            "curve_key": batch["curve_key"].take(doc_indices),
        }
    )
