"""Contiguous byte buffers for batches of texts, with word indexing and hashing."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from playtrail.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary_array,
    segment_ids,
    concat_ranges,
    mix64,
    to_binary_array,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | (data - np.uint8(9) < 5)


def uint64_window_view(padded: np.ndarray) -> np.ndarray:
    """Return a sliding-window view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine the ``width`` hashes starting at each position into a single hash."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix64(combined)


class TextBuffer:
    """UTF-8 texts concatenated into one buffer, each followed by a newline. Nulls are treated as empty.

    Text ``i`` is ``data[starts[i]:ends[i]]``.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        data, offsets = from_binary_array(column.fill_null(""), np.uint8)
        view = memoryview(data)
        slices = [
            view[start:end]
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        self.raw = b"\n".join([*slices, bytes(8)])
        padded = np.frombuffer(self.raw, np.uint8)
        self.data = padded[:-8]
        self.eights = uint64_window_view(padded)
        self.starts = offsets[:-1] + np.arange(len(slices))
        self.ends = offsets[1:] + np.arange(len(slices))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each span."""
        return pa.array(
            [self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each span."""
        hashes = mix64(
            (self.eights[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype("u8") * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            self.eights[starts[span_indices] + offsets]
            & _BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks + mix64(offsets)), lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` bytes at each start offset."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, width, 8):
            hashes = mix64(
                hashes
                + (self.eights[starts + offset] & _BYTE_MASKS[min(width - offset, 8)])
            )
        return hashes


class WordIndex:
    """Index of the words in a batch of texts, numbered consecutively. Text ``i`` has words ``starts[i]:ends[i]``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.texts = TextBuffer(column)
        self._edges = np.flatnonzero(np.diff(is_space(self.texts.data), prepend=True))
        self.first_bytes, self.end_bytes = (
            self._edges[::2].copy(),
            self._edges[1::2].copy(),
        )
        self.starts = np.searchsorted(self.first_bytes, self.texts.starts)
        self.ends = np.searchsorted(self.first_bytes, self.texts.ends)

    def __len__(self) -> int:
        return len(self.first_bytes)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.ends - self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.span_hashes(
            self.first_bytes, self.end_bytes - self.first_bytes
        )

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        return to_binary_array(
            self.texts.data, np.concatenate([[0], self._edges])
        ).take(2 * indices + 1)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each non-empty span of words, including the whitespace between them."""
        return self.texts.cut(self.first_bytes[starts], self.end_bytes[ends - 1])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(
            self.starts, np.maximum(self.ends - self.starts - width + 1, 0)
        )

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` words at each start index."""
        return (
            rolling_hashes(self.hashes, width)[starts]
            if len(starts)
            else np.zeros(0, np.uint64)
        )
