"""Ragged numpy arrays for use inside tasks.

Many sequences lie in one flat array, and sequence ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The working arrays for a chunk of text take some forty times its size.
CHUNK_BYTES = 1 << 21


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut strings or byte strings into runs of about ``limit`` bytes; each stays whole."""
    before = lengths_to_bounds(pc.binary_length(values).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(before // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_chunk_slices(batch[column], limit))


def from_binary(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The flat contents and the bounds of strings or byte strings."""
    large = values.cast(pa.large_binary())
    _, offsets, data = large.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(large) + 1, 8 * large.offset)
    flat = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One byte string for each sequence."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(flat)]
    )


def to_lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list for each sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """For each start, that many consecutive numbers, all in one flat array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sum_sequences(
    flat: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each sequence, along the first axis; 0 for an empty one."""
    totals = np.zeros((len(bounds) - 1, *flat.shape[1:]), dtype or flat.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(flat, bounds[filled], dtype=totals.dtype)
    return totals
