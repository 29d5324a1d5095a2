"""Partition a corpus into chunks of a few megabytes and count the fingerprints shared between documents.

Deduplication looks up roughly one fingerprint per word. One Spark row per fingerprint would be many times
larger than the text, so each chunk pre-aggregates its fingerprints and shuffles them to their buckets in
packed batches. This also limits skew: a bucket receives each fingerprint at most once per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrail.llm.arrays import (
    LOW_32_MASK,
    run_start_mask,
    min_by_group,
    numbered,
    stable_argsort,
)
from playtrail.llm.parcels import FAN_OUT, RecordExchange, partition_round_robin

CHUNK_BYTES = 1 << 22

# Added to each row's text size so that empty documents also count toward the chunk size.
_ROW_OVERHEAD_BYTES = 64


class ChunkedCorpus:
    """Documents hash-partitioned into chunks by ``doc_id`` and ``text``.

    Row order within a chunk is deterministic, so offsets stay valid across passes and task retries.
    All passes within one query reuse the same shuffle.
    """

    def __init__(
        self, docs: DataFrame, carry: Sequence[str] = (), chunk_bytes: int = CHUNK_BYTES
    ):
        spark = docs.sparkSession
        passthrough_cols = [F.struct(*carry).alias("carried")] if carry else []
        df = docs.select(
            F.col("doc_id").cast("long"),
            F.col("text").cast("string"),
            *passthrough_cols,
        )
        self.size = (
            df.agg(
                F.sum(
                    F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
                )
            ).first()[0]
            or 0
        )
        self.count = max(
            math.ceil(self.size / chunk_bytes), spark.sparkContext.defaultParallelism
        )
        chunk_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count))
        self.rows = partition_round_robin(df.withColumn("chunk", chunk_id), "chunk")

    def each(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call ``func`` with the ID and sorted rows of each chunk."""

        def process_chunk(key, table):
            return func(key[0].as_py(), _sort_documents(table))

        return self.rows.groupBy("chunk").applyInArrow(process_chunk, schema)

    def each_with(
        self,
        messages_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like ``each``, but also pass the rows of ``messages_df`` whose ``receiver`` matches the chunk ID."""

        def process_chunk(key, table, messages):
            return func(key[0].as_py(), _sort_documents(table), messages)

        grouped_messages = partition_round_robin(messages_df, "receiver").groupBy(
            "receiver"
        )
        return (
            self.rows.groupBy("chunk")
            .cogroup(grouped_messages)
            .applyInArrow(process_chunk, schema)
        )


def _sort_documents(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class ChunkKeys(NamedTuple):
    """Fingerprints found in a chunk, each with its row index and the offset to index it under.

    The maximum value of the ``places`` dtype is a sentinel for keys that are looked up but not indexed.
    """

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray


class SharedKeys(NamedTuple):
    """The indices of a chunk's shared keys, with their document counts and first indexed locations.

    ``counts`` and ``homes`` are the same for every occurrence of a key. Each value in ``homes`` packs a
    chunk ID and an offset into one integer.
    """

    found: np.ndarray
    counts: np.ndarray
    homes: np.ndarray


class SharedKeyCounter:
    """Finds indexed keys that occur in multiple documents or, with ``within_documents``, more than once anywhere.

    The number of buckets equals the number of chunks, and a key is identified by its bucket plus 32 hash
    bits. Collisions can cause a few false positives, but there are no false negatives.
    """

    def __init__(
        self,
        chunk_count: int,
        offset_dtype: type,
        within_documents: bool = False,
        fan_out: int = FAN_OUT,
    ):
        self._bucket_count = chunk_count
        self._place_type = offset_dtype
        self._within_documents = within_documents
        count_fields = {"keys": np.uint32, "counts": np.uint16, "places": offset_dtype}
        result_fields = count_fields | {
            "counts": np.uint32,
            "chunks": np.min_scalar_type(chunk_count),
        }
        self._tallies = RecordExchange(chunk_count, count_fields, fan_out)
        self._answers = RecordExchange(chunk_count, result_fields, fan_out)

    def take(
        self, corpus: ChunkedCorpus, extract_keys: Callable[[pa.Table], ChunkKeys]
    ) -> DataFrame:
        """Compute the shared keys of all chunks. Pass them to ``ChunkedCorpus.each_with`` and decode with ``read``."""
        counts_df = corpus.each(
            lambda chunk_id, table: self._tally(chunk_id, extract_keys(table)),
            self._tallies.schema,
        )
        buckets = partition_round_robin(
            self._tallies.forward(counts_df), "receiver"
        ).groupBy("receiver")
        results_df = buckets.applyInArrow(
            lambda key, table: self._answer(key[0].as_py(), table), self._answers.schema
        )
        return self._answers.forward(results_df)

    def read(self, results: pa.Table, hashes: np.ndarray) -> SharedKeys:
        """Look up a chunk's fingerprints in the results that ``take`` produced for it."""
        buckets, records = self._answers.unpack(results)
        matches = (
            pc.index_in(
                self._shorten(hashes), pa.array(buckets << 32 | records["keys"])
            )
            .fill_null(-1)
            .to_numpy()
        )
        found = np.flatnonzero(matches >= 0)
        counts, offsets, chunk_ids = (
            records[name][matches[found]].astype("i8")
            for name in ("counts", "places", "chunks")
        )
        return SharedKeys(found, counts, chunk_ids << 32 | offsets)

    def _shorten(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> 32) * np.uint64(self._bucket_count) >> 32
        return (buckets << 32 | hashes & LOW_32_MASK).view(np.int64)

    def _tally(self, chunk_id: int, keys: ChunkKeys) -> pa.Table:
        key_ids, distinct_keys = numbered(self._shorten(keys.hashes))
        key_row_pairs = np.sort(key_ids << 32 | keys.rows)
        counts = np.bincount(key_row_pairs[run_start_mask(key_row_pairs)] >> 32)
        if self._within_documents:
            counts = np.maximum(counts, np.minimum(np.bincount(key_ids), 2))
        short_keys = distinct_keys.to_numpy()
        offsets = min_by_group(
            key_ids, keys.places.astype(self._place_type), len(short_keys)
        )
        return self._tallies.pack(
            chunk_id,
            short_keys >> 32,
            keys=short_keys,
            counts=_clip_counts(counts, np.uint16),
            places=offsets,
        )

    def _answer(self, bucket: int, partial_counts: pa.Table) -> pa.Table:
        chunk_ids, records = self._tallies.unpack(partial_counts)
        order = stable_argsort(records["keys"])
        groups = np.cumsum(run_start_mask(records["keys"][order])) - 1
        totals = np.bincount(groups, records["counts"][order])
        is_shared = (totals > 1)[groups]
        shared_idx = order[is_shared]
        groups = groups[is_shared]
        offsets = records["places"][shared_idx]
        is_indexed = offsets != np.iinfo(self._place_type).max
        locations = min_by_group(
            groups[is_indexed],
            (chunk_ids[shared_idx] << 32 | offsets)[is_indexed],
            len(totals),
        )[groups]
        has_location = locations != np.iinfo(np.int64).max
        shared_idx = shared_idx[has_location]
        counts = _clip_counts(totals[groups[has_location]], np.uint32)
        locations = locations[has_location]
        results = {
            "keys": records["keys"][shared_idx],
            "counts": counts,
            "places": locations,
            "chunks": locations >> 32,
        }
        return self._answers.pack(bucket, chunk_ids[shared_idx], **results)


def _clip_counts(counts: np.ndarray, dtype: type) -> np.ndarray:
    """Clip counts to fit ``dtype``. They are only used for load balancing, so very large ones need not be exact."""
    return np.minimum(counts, np.iinfo(dtype).max)
