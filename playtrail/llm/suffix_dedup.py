"""Exact substring deduplication with suffix arrays: removes byte sequences that occur in an earlier document.

A single suffix array over the whole corpus cannot be built in parallel. Instead, each window is assigned
an anchor that depends only on the window's bytes, and windows are partitioned into shards by anchor.
Identical windows therefore always land in the same shard, and each shard is sorted independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtrail.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    from_binary_array,
    min_by_group,
    merge_spans,
    stable_argsort,
    to_binary_array,
)
from playtrail.llm.chunks import CHUNK_BYTES, ChunkedCorpus, ChunkKeys
from playtrail.llm.induced_sorting import MAX_DEPTH, iter_sorted_suffixes
from playtrail.llm.passages import (
    HOT_KEY_THRESHOLD,
    Anchors,
    RepeatSearch,
    remove_spans,
    find_repeated_spans,
    group_spans_by_text,
    to_chunk_spans,
    uncovered_mask,
)
from playtrail.llm.spill import GrowableArray, SpillAllocator
from playtrail.llm.texts import TextBuffer

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
_WINDOW_BATCH_SIZE = 1 << 15
_NO_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    *,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    shard_bytes: int = 1 << 24,
    memory_items: int = 1 << 21,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every run of ``window`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries. Each row yields
    ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``, the ``kept`` bytes and the passthrough
    columns in ``carry``. Other columns are dropped, as are passthrough columns whose names collide with
    an output column. With ``whole_characters``, partially covered characters are preserved so that
    ``kept`` is valid UTF-8.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Empty input returns no rows, and texts
    are never truncated. The remaining arguments only affect how work is distributed: there is one shard
    per ``shard_bytes`` of the corpus, and its arrays and queues spill to disk above ``memory_items`` values.
    """
    if not 1 <= window <= MAX_DEPTH:
        raise ValueError(f"a window has 1 to {MAX_DEPTH} bytes")
    chunks = ChunkedCorpus(docs, carry, chunk_bytes)
    search = RepeatSearch(
        window,
        False,
        partial(_compute_anchors, window),
        partial(_search_shard, window, memory_items),
    )
    spans = find_repeated_spans(chunks, search, shard_bytes, crowd)
    return remove_spans(
        chunks, spans, partial(_remove_byte_spans, whole_characters), _RESULT_SCHEMA
    )


def _compute_anchors(window: int, rows: pa.Table) -> Anchors:
    """Compute the anchors for all windows in a chunk. About ``window / 3`` consecutive windows share each anchor.

    Anchors are the mod-minimizers of Groot Koerkamp and Pibiri (2024): the position of a window's smallest
    t-mer, modulo the number of candidates, selects an anchor that is more than half a window long.
    """
    texts = TextBuffer(rows["text"])
    num_candidates = max((window - 6) // 2, 1)
    num_windows = max(len(texts.data) - window, 0)
    positions = np.empty(num_windows, np.int32)
    for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
        starts = np.arange(
            offset, min(offset + _WINDOW_BATCH_SIZE, num_windows), dtype=np.int32
        )
        positions[offset : offset + len(starts)] = (
            _select_anchor_positions(texts, starts, window, num_candidates)
            if num_candidates > 1
            else starts
        )

    is_run_start = run_start_mask(positions)
    boundaries = np.concatenate(
        [texts.starts, np.maximum(texts.ends - window + 1, texts.starts)]
    )
    is_run_start[boundaries[boundaries < num_windows]] = True
    first_windows = np.flatnonzero(is_run_start)
    last_windows = np.append(first_windows, num_windows)[1:] - 1
    text_indices = np.searchsorted(texts.starts, first_windows, "right") - 1
    in_bounds = last_windows + window <= texts.ends[text_indices]
    first_windows = first_windows[in_bounds]
    last_windows = last_windows[in_bounds]
    text_indices = text_indices[in_bounds]
    anchor_starts = positions[first_windows].astype(np.int64)
    return Anchors(
        texts,
        ChunkKeys(
            texts.window_hashes(anchor_starts, window - num_candidates + 1),
            text_indices,
            anchor_starts,
        ),
        first_windows,
        last_windows,
    )


def _select_anchor_positions(
    texts: TextBuffer, starts: np.ndarray, window: int, num_candidates: int
) -> np.ndarray:
    """Return the anchor start position for each of a range of consecutive windows."""
    num_tmers = 2 * num_candidates
    first = int(starts[0])
    end = int(starts[-1]) + num_tmers
    min_hashes = texts.eights[first:end] << np.uint64(8 * (7 - window + num_tmers))
    min_hashes ^= min_hashes >> 29
    min_hashes *= GOLDEN_RATIO_64
    min_hashes &= np.uint64(0xFFFFFFFF00000000)
    min_hashes |= np.arange(first, end, dtype=np.uint64)
    covered = 1
    while covered < num_tmers:
        step = min(covered, num_tmers - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    positions = min_hashes.astype(np.int32)
    return positions - (positions - starts >= num_candidates) * np.int32(num_candidates)


def _search_shard(
    window: int, memory_items: int, parts: Iterable[pa.Table]
) -> Iterator[pa.Table]:
    """Yield the spans of a shard's passages that also occur in a passage from an earlier document."""
    allocator = SpillAllocator.of_task(memory_items)
    text = GrowableArray(allocator, np.uint8)
    offsets = GrowableArray(allocator, np.int64)
    columns = {
        name: GrowableArray(allocator, np.int64)
        for name in ("receiver", "start", "doc_id")
    }
    for part in parts:
        data, edges = from_binary_array(part["content"], np.uint8)
        offsets.extend(len(text) + edges[:-1])
        text.extend(data)
        for name, buffer in columns.items():
            buffer.extend(part[name].to_numpy())
    offsets.extend([len(text)])
    text.extend(np.zeros(8))

    passages = {name: buffer.values for name, buffer in columns.items()}
    is_duplicate = _mark_duplicate_windows(
        text.values, offsets.values, passages["doc_id"], window, allocator
    )
    for block in allocator.blocks(len(is_duplicate)):
        edges = block.start + np.flatnonzero(
            np.diff(is_duplicate[block], prepend=False, append=False)
        )
        split_points = offsets.values[
            slice(*offsets.values.searchsorted([block.start + 1, block.stop]))
        ]
        split_points = split_points[
            is_duplicate[split_points] & is_duplicate[split_points - 1]
        ]
        starts, ends = (
            np.sort(np.concatenate([endpoints, split_points]))
            for endpoints in (edges[::2], edges[1::2])
        )
        yield to_chunk_spans(passages, offsets.values, starts, ends + window - 1)


def _mark_duplicate_windows(
    padded: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
    allocator: SpillAllocator,
) -> np.ndarray:
    """Return a mask of the window starts whose suffix array interval contains a smaller document id.

    The suffix array is streamed in blocks and never materialized. Only the interval still open at the end of
    a block is buffered: the windows of its earliest document stay pending in case an earlier one follows.
    """
    is_duplicate = allocator.zeros(offsets[-1], bool)
    pending = GrowableArray(allocator, np.int32)
    open_min_id = _NO_DOC_ID
    for suffixes, lcp in iter_sorted_suffixes(padded, window, allocator):
        matches_previous = lcp >= window
        intervals = np.cumsum(~matches_previous)
        last_interval = intervals[-1]
        candidates = np.flatnonzero(
            matches_previous | np.append(matches_previous[1:], True)
        )
        candidates = candidates[stable_argsort(suffixes[candidates])]
        passage_indices = offsets.searchsorted(suffixes[candidates], "right") - 1
        in_bounds = suffixes[candidates] + window <= offsets[passage_indices + 1]
        starts = suffixes[candidates[in_bounds]]
        intervals = intervals[candidates[in_bounds]]
        ids = doc_ids[passage_indices[in_bounds]]

        min_ids = min_by_group(intervals, ids, last_interval + 1)
        if min_ids[0] < open_min_id:
            is_duplicate[pending.values] = True
        if min_ids[0] < open_min_id or last_interval:
            pending = GrowableArray(allocator, np.int32)
        min_ids[0] = min(min_ids[0], open_min_id)
        is_duplicate[starts[ids > min_ids[intervals]]] = True
        open_min_id = min_ids[last_interval]
        pending.extend(starts[(intervals == last_interval) & (ids == open_min_id)])
    return is_duplicate


def _remove_byte_spans(
    whole_characters: bool,
    column: pa.ChunkedArray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    texts = TextBuffer(column)
    starts, ends = merge_spans(starts, ends)
    if whole_characters:
        # A UTF-8 character has at most three continuation bytes, each starting with the bits 10.
        for _ in range(3):
            starts = starts + (texts.data[starts] >> 6 == 2)
            ends = ends - (texts.data[ends] >> 6 == 2)
        starts, ends = starts[starts < ends], ends[starts < ends]
    keep_mask = uncovered_mask(len(texts.data), starts, ends)
    keep_mask[texts.ends] = False
    sizes = texts.ends - texts.starts
    removed_counts = np.bincount(
        np.searchsorted(texts.ends, starts), ends - starts, len(sizes)
    ).astype(np.int64)
    return {
        "n_bytes": sizes,
        "n_removed": removed_counts,
        "spans": group_spans_by_text(texts, starts, ends),
        "kept": to_binary_array(
            texts.data[keep_mask], lengths_to_offsets(sizes - removed_counts)
        ),
    }
