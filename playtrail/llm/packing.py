"""Pack tokenized documents into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.arrays import (
    lengths_to_offsets,
    split_batches_by_size,
    from_binary_array,
    segment_ids,
    concat_ranges,
    to_binary_array,
)
from playtrail.llm.packing_plan import Slot, plan_slots
from playtrail.llm.tokens import encoder_for
from playtrail.operators.ordered import running_sum, with_running_aggregates
from playtrail.session import shuffle_partitions
from playtrail.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_NUM_HASH_BUCKETS = 1 << 20


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, split the tokens into pieces, and assign each piece to a sequence.

    Each document is split into full windows and a remainder. Remainders are bin-packed using non-negative
    least squares on their length histogram. Any left over are packed greedily and split again at sequence
    boundaries, so every sequence except the last is full.

    Each piece has ``doc_id``, its ``start`` in the document, its ``length``, the document's token count
    ``doc_tokens``, its token ``ids`` as little-endian 32-bit integers, a zero-based ``sequence_id`` and its
    ``offset`` in that sequence. The packing is deterministic. ``tokenizer_file`` is a ``tokenizers`` JSON
    file and only needs to exist on the driver.

    A null or empty text produces only ``end_id``. Each row is a separate document, even with a null or
    duplicate id. Other columns are ignored, empty input returns no rows, and texts are never truncated.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    id_type = encoder_for(broadcast_tokenizer.value).id_type
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    pieces = materialize(
        texts.mapInArrow(
            partial(_tokenize_and_split, broadcast_tokenizer, window, end_id),
            _PIECE_SCHEMA,
        )
    )

    # Safe to collect and broadcast: there are at most ``window`` distinct lengths and four times as many slots.
    slots = plan_slots(dict(pieces.groupBy("length").count().collect()), window)
    slot_columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    plan = F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(Slot._fields, slot_columns))))
    )
    assigned = (
        _rank_within_length(pieces)
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    assigned = assigned.withColumn(
        "position", F.expr("first_position + (rank - first_rank) * stride")
    )

    spanned_sequence_ids = F.expr(
        f"explode(sequence(position div {window}, (position + length - 1) div {window}))"
    )
    fragments = assigned.withColumn("sequence_id", spanned_sequence_ids).selectExpr(
        "*",
        f"greatest(sequence_id * {window} - position, 0) AS skipped",
        f"least((sequence_id + 1) * {window} - position, length) AS reached",
    )
    packed = fragments.selectExpr(
        "doc_id",
        "start + skipped AS start",
        "reached - skipped AS length",
        "doc_tokens",
        f"substring(ids, int(skipped * {id_type.itemsize} + 1), int((reached - skipped) * {id_type.itemsize})) AS ids",
        "sequence_id",
        f"(position + skipped) % {window} AS offset",
    )
    return packed.mapInArrow(partial(_widen_ids, id_type), packed.schema)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded ``length``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    padding_expr = f"repeat('{pad_id.to_bytes(4, 'little').hex()}', if(bit_count(length) = 1, 0, int({window} - length)))"
    return sequences.selectExpr(
        "sequence_id",
        f"concat(aggregate(pieces.ids, binary(''), (head, ids) -> concat(head, ids)), unhex({padding_expr})) AS ids",
        "length",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize_and_split(
    definition: Broadcast, window: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        token_ids, offsets = encoder_for(definition.value).encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(doc_lengths // -window)
        row_indices = segment_ids(piece_counts)
        starts = window * concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(doc_lengths[row_indices] - starts, window)
        serialized_ids = to_binary_array(
            np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(piece_lengths)
        )
        columns = {
            "start": starts,
            "length": piece_lengths,
            "doc_tokens": doc_lengths[row_indices],
            "ids": serialized_ids,
        }
        yield pa.record_batch({"doc_id": batch["doc_id"].take(row_indices), **columns})


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0 in hash order, so that duplicates rarely share a sequence."""
    hashed = pieces.withColumn(
        "lot",
        F.pmod(F.xxhash64("doc_id", "start", "doc_tokens"), F.lit(_NUM_HASH_BUCKETS)),
    )
    range_bucket = F.expr(
        f"lot * {4 * shuffle_partitions(pieces.sparkSession)} div {_NUM_HASH_BUCKETS}"
    )
    order_cols = ["lot", "doc_id", "start", "doc_tokens", "ids"]
    return with_running_aggregates(
        hashed,
        ["length"],
        order_cols,
        range_bucket,
        include_current=False,
        rank=running_sum(F.lit(1)),
    )


def _widen_ids(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Cast token ids to uint32. They are stored and shuffled in the narrowest dtype that fits the vocabulary."""
    for batch in split_batches_by_size(batches, "ids"):
        token_ids, offsets = from_binary_array(batch["ids"], id_type)
        yield batch.set_column(
            batch.schema.get_field_index("ids"),
            "ids",
            to_binary_array(token_ids.astype("<u4"), offsets),
        )
