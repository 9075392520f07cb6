"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al.).

Segment layout (all fields little-endian)::

    header   "PFR1", then the number of values (u32)
    index    byte offset of each block within the segment (u32)
    blocks   minimum (u32), bit width (u8), exception count (u8), bytes per exception (u8),
             the low ``width`` bits of each of the 128 deltas from the minimum,
             the exception positions within the block (u8), and their remaining high bits

The last block is padded with its last value. The index allows any range to be decoded without
decoding the whole segment.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basketry.llm.arrays import lengths_to_bounds, get_parent_indices, ranges

BLOCK_SIZE = 128
PERCENTILE = 90
MAGIC = b"PFR1"
SEGMENT_HEADER_BYTES = 8
BLOCK_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("high_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode values as a segment, sizing each block's bit width to fit the given percentile."""
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    rank = max(1, math.ceil(BLOCK_SIZE * percentile / 100))
    widths = _bit_lengths(sorted_blocks[:, rank - 1] - minimum)
    deltas = blocks - minimum[:, None]
    low_bits = deltas & ((1 << widths) - 1).astype(np.uint32)[:, None]
    exception_idx = np.flatnonzero(deltas != low_bits)

    headers = np.zeros(len(blocks), BLOCK_HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, widths
    headers["count"] = counts = np.bincount(
        exception_idx // BLOCK_SIZE, minlength=len(blocks)
    )
    headers["high_bytes"] = high_bytes = (
        _bit_lengths(sorted_blocks[:, -1] - minimum) - widths + 7
    ) // 8
    sizes = (
        BLOCK_HEADER_DTYPE.itemsize
        + widths * BLOCK_SIZE // 8
        + counts * (1 + high_bytes)
    )
    bounds = SEGMENT_HEADER_BYTES + 4 * len(blocks) + lengths_to_bounds(sizes)
    segment = np.zeros(bounds[-1], np.uint8)
    starts = bounds[:-1]

    header_and_index = MAGIC + np.append(len(values), starts).astype("<u4").tobytes()
    segment[: len(header_and_index)] = np.frombuffer(header_and_index, np.uint8)
    segment[_get_header_byte_indices(starts)] = headers.view(np.uint8)
    for width, indices, windows in _group_blocks_by_width(segment, headers):
        windows[starts[indices] + BLOCK_HEADER_DTYPE.itemsize] = _pack(
            low_bits[indices], width
        )
    block_idx, position_offsets, high_offsets = _locate_exceptions(starts, headers)
    segment[position_offsets] = exception_idx % BLOCK_SIZE
    high_bits = deltas.ravel()[exception_idx] >> widths[block_idx]
    for byte in range(4):
        has_byte = high_bytes[block_idx] > byte
        segment[high_offsets[has_byte] + byte] = high_bits[has_byte] >> 8 * byte & 0xFF
    return segment.tobytes()


def decode(encoded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode values ``[start:stop]`` of a segment, reading only the blocks that contain them."""
    if encoded[: len(MAGIC)] != MAGIC:
        raise ValueError("not a patched frame-of-reference segment")
    segment = np.frombuffer(encoded, np.uint8)
    n_values = int.from_bytes(encoded[len(MAGIC) : SEGMENT_HEADER_BYTES], "little")
    start, stop, _ = slice(start, stop).indices(n_values)
    index = np.frombuffer(
        encoded, "<u4", math.ceil(n_values / BLOCK_SIZE), SEGMENT_HEADER_BYTES
    )
    starts = index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE)].astype(np.int64)
    headers = segment[_get_header_byte_indices(starts)].view(BLOCK_HEADER_DTYPE)

    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width, indices, windows in _group_blocks_by_width(segment, headers):
        blocks[indices] = _unpack(
            windows[starts[indices] + BLOCK_HEADER_DTYPE.itemsize], width
        )
    block_idx, position_offsets, high_offsets = _locate_exceptions(starts, headers)
    high_bits = np.zeros(len(block_idx), np.uint32)
    for byte in range(4):
        has_byte = headers["high_bytes"][block_idx] > byte
        high_bits[has_byte] |= (
            segment[high_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_idx, segment[position_offsets]] |= (
        high_bits << headers["width"][block_idx]
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: max(0, stop - start)]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _get_header_byte_indices(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(BLOCK_HEADER_DTYPE.itemsize)).ravel()


def _group_blocks_by_width(
    segment: np.ndarray, headers: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each nonzero bit width, its block indices, and sliding windows of its packed size."""
    return [
        (
            width,
            np.flatnonzero(headers["width"] == width),
            sliding_window_view(
                segment, width * BLOCK_SIZE // 8, writeable=segment.flags.writeable
            ),
        )
        for width in np.unique(headers["width"]).tolist()
        if width
    ]


def _locate_exceptions(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index and the byte offsets of its position and high bits."""
    widths, counts, high_bytes = (
        headers[name].astype(np.int64) for name in BLOCK_HEADER_DTYPE.names[1:]
    )
    offsets = starts + BLOCK_HEADER_DTYPE.itemsize + widths * BLOCK_SIZE // 8
    block_idx = get_parent_indices(counts)
    rank = ranges(0, counts)
    return (
        block_idx,
        offsets[block_idx] + rank,
        (offsets + counts)[block_idx] + rank * high_bytes[block_idx],
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((width * BLOCK_SIZE // 32, len(blocks)), "<u4")
    for position, values in enumerate(np.ascontiguousarray(blocks.T)):
        word_idx, shift = divmod(position * width, 32)
        words[word_idx] |= values << shift
        if shift + width > 32:
            words[word_idx + 1] |= values >> 32 - shift
    return np.ascontiguousarray(words.T).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").T)
    columns = np.empty((BLOCK_SIZE, len(packed)), np.uint32)
    for position in range(BLOCK_SIZE):
        word_idx, shift = divmod(position * width, 32)
        columns[position] = words[word_idx] >> shift
        if shift + width > 32:
            columns[position] |= words[word_idx + 1] << 32 - shift
    return (columns & (1 << width) - 1).T
