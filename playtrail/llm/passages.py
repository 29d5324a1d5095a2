"""Co-locates candidate duplicate passages in shards of bounded size.

A window can only repeat if an anchor inside it does, so all windows around a shared anchor are routed to one
shard, keyed by the anchor's home position (``SharedKeys.homes``). The anchors of a copied passage have adjacent
home positions, so the passage is shuffled as one piece. The more documents contain an anchor, the shorter the
segment of home positions that maps to one shard. Windows around hot anchors are partitioned by their own hashes.

Positions are byte or word offsets within a chunk. A span consists of a ``receiver`` chunk id, a ``start`` and
an ``end``. A passage is a span plus its ``content``; null content marks a known duplicate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrail.llm.arrays import (
    LOW_32_MASK,
    min_by_group,
    merge_spans,
    numbered,
    concat_ranges,
    mix64,
)
from playtrail.llm.chunks import SharedKeyCounter, ChunkedCorpus, ChunkKeys, SharedKeys
from playtrail.llm.parcels import partition_round_robin
from playtrail.llm.texts import TextBuffer, WordIndex

HOT_KEY_THRESHOLD = 1 << 15

_SPAN_COLUMNS = ["receiver", "start", "end"]
_SPAN_SCHEMA = "receiver long, start long, end long"
_PASSAGE_SCHEMA = (
    f"{_SPAN_SCHEMA}, shard long, doc_id long, offset long, content binary"
)
_MAX_DOC_ID = np.iinfo(np.int64).max
_MAX_SEGMENT_LENGTH = 1 << 14
_PASSAGE_BATCH_SIZE = 1 << 16


class Anchors(NamedTuple):
    """A chunk's anchors. Anchor ``i`` represents the windows starting from ``firsts[i]`` through ``lasts[i]``."""

    units: TextBuffer | WordIndex
    keys: ChunkKeys
    firsts: np.ndarray
    lasts: np.ndarray


class RepeatSearch(NamedTuple):
    """A strategy for finding repeated windows: how to select anchors and how to search a shard's passages."""

    window: int
    within_documents: bool
    anchors_of: Callable[[pa.Table], Anchors]
    search: Callable[[Iterable[pa.Table]], Iterable[pa.Table]]


def find_repeated_spans(
    chunks: ChunkedCorpus,
    strategy: RepeatSearch,
    shard_bytes: int,
    hot_key_threshold: int,
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows.

    Uses one shard per ``shard_bytes`` of the corpus. To limit skew, windows around an anchor that occurs
    in more than ``hot_key_threshold`` documents are spread across shards.
    """
    spark = chunks.rows.sparkSession
    key_counter = SharedKeyCounter(chunks.count, np.uint32, strategy.within_documents)
    shard_count = max(
        math.ceil(chunks.size / shard_bytes), spark.sparkContext.defaultParallelism
    )

    def emit_passages(chunk_id: int, rows: pa.Table, key_counts: pa.Table) -> pa.Table:
        anchors = strategy.anchors_of(rows)
        routed = _route_passages(
            anchors,
            key_counter.read(key_counts, anchors.keys.hashes),
            strategy.window,
            shard_count,
            hot_key_threshold,
        )
        return _build_passages(
            chunk_id, rows, anchors.units, *routed, strategy.within_documents
        )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_duplicates = []

        def iter_candidates() -> Iterator[pa.Table]:
            for batch in batches:
                passages = pa.table(batch)
                known_duplicates.append(
                    passages.filter(passages["content"].is_null()).select(_SPAN_COLUMNS)
                )
                candidates, duplicates = _split_duplicate_passages(
                    passages.drop_null(), strategy.within_documents
                )
                known_duplicates.append(duplicates)
                yield candidates

        for spans in strategy.search(iter_candidates()):
            yield from spans.to_batches()
        for spans in known_duplicates:
            yield from spans.to_batches()

    key_counts_df = key_counter.take(
        chunks, lambda rows: strategy.anchors_of(rows).keys
    )
    passages_df = partition_round_robin(
        chunks.each_with(key_counts_df, emit_passages, _PASSAGE_SCHEMA), "shard"
    )
    sorted_df = passages_df.sortWithinPartitions(
        "shard", F.octet_length("content"), "content"
    )
    return sorted_df.groupBy("shard").applyInArrow(search_shard, _SPAN_SCHEMA)


def to_chunk_spans(
    passages: dict[str, np.ndarray],
    passage_starts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Map shard-relative spans back to their source chunks. ``passage_starts`` holds each passage's offset in the shard."""
    passage_indexes = np.searchsorted(passage_starts, starts, "right") - 1
    shifts = passages["start"][passage_indexes] - passage_starts[passage_indexes]
    return pa.table(
        [passages["receiver"][passage_indexes], starts + shifts, ends + shifts],
        _SPAN_COLUMNS,
    )


def remove_spans(
    chunks: ChunkedCorpus,
    spans_df: DataFrame,
    remove_fn: Callable[[pa.ChunkedArray, np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Return ``doc_id``, the columns ``remove_fn`` derives from texts and spans, and non-conflicting passthrough columns."""
    output_schema = StructType.fromDDL(f"doc_id long, {schema}")
    passthrough_fields = [
        field for field in chunks.rows.schema if field.name == "carried"
    ]

    def process_chunk(_: int, rows: pa.Table, spans: pa.Table) -> pa.Table:
        columns = remove_fn(
            rows["text"], spans["start"].to_numpy(), spans["end"].to_numpy()
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                **columns,
                **{field.name: rows[field.name] for field in passthrough_fields},
            }
        )

    passthrough_cols = [
        name
        for field in passthrough_fields
        for name in field.dataType.names
        if name.lower() not in output_schema.names
    ]
    result_df = chunks.each_with(
        spans_df, process_chunk, StructType([*output_schema, *passthrough_fields])
    )
    return result_df.select(
        *output_schema.names,
        *(F.col("carried")[name].alias(name) for name in passthrough_cols),
    )


def group_spans_by_text(
    units: TextBuffer | WordIndex, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the merged spans of each text, with offsets relative to the start of that text."""
    text_indexes = np.searchsorted(units.ends, starts, "right")
    shifts = (text_indexes << 32) - units.starts[text_indexes]
    starts, ends = merge_spans(starts + shifts, ends + shifts)
    merged_spans = pa.StructArray.from_arrays(
        [starts & LOW_32_MASK, ends & LOW_32_MASK], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(len(units.starts) + 1)), merged_spans
    )


def uncovered_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask over ``length`` positions that is true outside all spans."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [length]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def _route_passages(
    anchors: Anchors,
    shared_keys: SharedKeys,
    window: int,
    shard_count: int,
    hot_key_threshold: int,
) -> Sequence[np.ndarray]:
    """Return the shard id, start and end of every passage in a chunk."""
    first_starts = anchors.firsts[shared_keys.found]
    last_starts = anchors.lasts[shared_keys.found]
    is_hot = shared_keys.counts > hot_key_threshold
    segment_bits = np.log2(
        np.clip(8 * hot_key_threshold // shared_keys.counts, 1, _MAX_SEGMENT_LENGTH)
    ).astype(np.int64)
    segment_hashes = mix64(shared_keys.homes >> segment_bits << segment_bits)
    hot_starts, hot_ends = merge_spans(first_starts[is_hot], last_starts[is_hot] + 1)
    hot_window_starts = concat_ranges(hot_starts, hot_ends - hot_starts)
    shard_keys = np.concatenate(
        [
            segment_hashes[~is_hot],
            anchors.units.window_hashes(hot_window_starts, window),
        ]
    )
    shard_prefixes = (shard_keys % np.uint64(shard_count)).astype(np.int64) << 32
    starts, ends = merge_spans(
        shard_prefixes + np.concatenate([first_starts[~is_hot], hot_window_starts]),
        shard_prefixes
        + np.concatenate([last_starts[~is_hot], hot_window_starts])
        + window,
        touching=False,
    )
    return starts >> 32, starts & LOW_32_MASK, ends & LOW_32_MASK


def _build_passages(
    chunk_id: int,
    rows: pa.Table,
    units: TextBuffer | WordIndex,
    shards: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    within_documents: bool,
) -> pa.Table:
    """Build a chunk's passage rows. Duplicates of an earlier passage are emitted with null content."""
    doc_ids = rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()

    def build_table(
        shard: np.ndarray, start: np.ndarray, end: np.ndarray, content: pa.Array
    ) -> pa.Table:
        doc_indexes = np.searchsorted(units.ends, start, "right")
        span_columns = {
            "receiver": np.full(len(start), chunk_id),
            "start": start,
            "end": end,
            "shard": shard,
        }
        source_columns = {
            "doc_id": doc_ids[doc_indexes],
            "offset": start - units.starts[doc_indexes],
        }
        return pa.table({**span_columns, **source_columns, "content": content})

    def deduplicate_batch(batch: slice) -> tuple[pa.Table, pa.Table]:
        content = units.cut(starts[batch], ends[batch])
        return _split_duplicate_passages(
            build_table(shards[batch], starts[batch], ends[batch], content),
            within_documents,
        )

    batch_results = [
        deduplicate_batch(slice(i, i + _PASSAGE_BATCH_SIZE))
        for i in range(0, len(starts) + 1, _PASSAGE_BATCH_SIZE)
    ]
    candidates, duplicates = (
        pa.concat_tables(tables) for tables in zip(*batch_results)
    )
    dup_starts, dup_ends = merge_spans(
        duplicates["start"].to_numpy(), duplicates["end"].to_numpy(), touching=False
    )
    arbitrary_shards = shards[mix64(dup_starts) % np.uint64(max(len(shards), 1))]
    return pa.concat_tables(
        [
            candidates,
            build_table(
                arbitrary_shards,
                dup_starts,
                dup_ends,
                pa.nulls(len(dup_starts), pa.binary()),
            ),
        ]
    )


def _split_duplicate_passages(
    passages: pa.Table, within_documents: bool
) -> tuple[pa.Table, pa.Table]:
    """Return the passages that still need searching, and the spans of exact duplicates of an earlier passage."""
    passages = passages.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
    content_ids, distinct_contents = numbered(passages["content"].combine_chunks())
    first_occurrence = min_by_group(
        content_ids, np.arange(len(content_ids)), len(distinct_contents)
    )[content_ids]
    doc_ids = passages["doc_id"].to_numpy()
    offsets = passages["offset"].to_numpy()
    is_duplicate = (doc_ids > doc_ids[first_occurrence]) | (
        within_documents & (offsets > offsets[first_occurrence])
    )
    return passages.filter(~is_duplicate), passages.select(_SPAN_COLUMNS).filter(
        is_duplicate
    )
