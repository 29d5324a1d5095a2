"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOW_32_MASK = (1 << 32) - 1

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every bit depends on all bits of the input."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item to which each place belongs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that have these starts and lengths, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first always does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of values below 2**32, several times faster than the general one."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed & LOW_32_MASK).view(np.int64)


def numbered(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, equal for equal values, and the distinct values in the order of their numbers."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, equal for equal pairs."""
    return numbered(left << 32 | right)[0]


def min_by_group(
    groups: np.ndarray, values: np.ndarray, group_count: int
) -> np.ndarray:
    """The least value of each group; the largest value of the type for a group that has none."""
    minima = np.full(group_count, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minima, groups, values)
    return minima


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that only touch are joined if ``touching`` is set."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1] if touching else starts[1:] >= ends[:-1]
    return np.concatenate([starts[:1], starts[1:][gaps]]), np.concatenate(
        [ends[:-1][gaps], ends[-1:]]
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of the values between each two bounds, as a binary column."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``to_blobs``, for a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a column holds about ``size`` bytes in each, and never more than that and one row."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(ends // size)), len(batch)]
        ):
            yield batch.slice(start, end - start)
