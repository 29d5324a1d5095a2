"""Mix sources according to target weights and distribute the mixture across shuffled shards.

Each source is a stream of its documents in seeded random order, repeated for multiple epochs and split into
blocks with a fixed word count. Its target determines its block quota. A binary tree over the shards splits
these quotas: each node samples its left child's allocation from a multivariate hypergeometric distribution.
This is equivalent to a global shuffle of all blocks, with exact totals and no global sort.

Each node must fit in a single task, and there may be as many sources as web hosts. Sources are therefore
hashed into a bounded number of buckets, the "colours" of the hypergeometric urn model. Sources in the same
bucket get consecutive block ranges and keep their exact quotas.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.texts import WORD_PATTERN
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import running_sum, with_running_aggregates
from playtrail.session import shuffle_partitions
from playtrail.sources.scratch import ScratchDir, materialize

# NumPy's hypergeometric sampler needs a population below one billion, so very large mixtures use larger blocks.
_MAX_BLOCKS = 500_000_000
# A prime larger than any block count, so modular multiplication by it permutes the blocks of a bucket.
_STRIDE = 2_654_435_761
_LEVELS_PER_STAGE = 8
_NODE_SCHEMA = (
    "first_shard long, end_shard long, colour long, first_slot long, blocks long"
)


class Mixture(NamedTuple):
    """The sampling plan for a data mixture.

    ``sources`` has ``source``, ``source_size``, ``weight`` and ``target``. ``documents`` has each input
    row's ``doc_id``, ``source``, ``size`` and sampled word count, ``taken``. ``draws`` has one row each time
    a document is sampled: ``shard``, ``position`` in the shard, ``doc_id``, ``source``, ``epoch`` and ``words``.
    """

    sources: DataFrame
    documents: DataFrame
    draws: DataFrame


def plan_mixture(
    docs: DataFrame,
    weigher: Callable[[DataFrame], DataFrame],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    whole_documents: bool = False,
    block_words: int = 2048,
    shard_blocks: int = 256,
    colours: int = 1 << 14,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture with ``share`` times the word count of ``docs``, which has ``doc_id``, ``source`` and ``text``.

    ``weigher`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. Targets are
    proportional to the weights but capped at ``max_epochs`` times a source's size, with the excess
    redistributed to the other sources. Each source's last draw is truncated to meet its target word count
    exactly; with ``whole_documents`` that draw is kept or dropped, whichever is closer to the target. The
    result is deterministic for a given input and seed. ``colours`` is the number of source hash buckets. It
    bounds the rows per tree node and only affects which shard a block is assigned to.

    A null source is treated like any other source, and a null weight as 0. Null texts and those without
    words have size 0 and are never sampled. Each row is a separate document, even with a null or duplicate
    id. Other columns are ignored, empty input returns empty results, and a text may span many blocks.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with ScratchDir(spark) as scratch:
        doc_sizes = scratch.keep(
            docs.select(
                "doc_id",
                "source",
                word_count.alias("size"),
                _document_fingerprint().alias("fingerprint"),
            )
        )
        source_sizes = scratch.keep(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(
            _with_targets(scratch.keep(weigher(source_sizes)), share, max_epochs)
        )
        streams = materialize(
            lookup(_with_offsets(doc_sizes, seed), sources, ["source"])
        )

    total_words = sources.agg(F.sum("quota")).first()[0] or 0
    block_words = max(block_words, math.ceil(total_words / _MAX_BLOCKS))
    quotas = materialize(_compute_block_quotas(sources, block_words, colours))
    samples = lookup(
        _expand_epochs(streams, max_epochs, whole_documents),
        quotas,
        ["source"],
        "inner",
    )
    samples = samples.withColumn(
        "block", F.expr(f"first_block + start div {block_words}")
    )
    sharded = lookup(
        samples,
        _assign_blocks_to_shards(quotas, shard_blocks, seed),
        ["colour", "block"],
        "inner",
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source", "start"), "source", "start"
    )
    draws = sharded.withColumn("position", F.row_number().over(shard_window) - 1)

    sampled_word_counts = sharded.groupBy("source", "offset", "size").agg(
        F.sum("words").alias("taken")
    )
    documents = lookup(
        streams, sampled_word_counts, ["source", "offset", "size"]
    ).fillna({"taken": 0})
    return Mixture(
        sources.drop("quota"),
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        draws.select(
            "shard",
            "position",
            "doc_id",
            "source",
            "fingerprint",
            "epoch",
            "size",
            "words",
        ),
    )


def make_named_weigher(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Callable[[DataFrame], DataFrame]:
    """Return a weigher that looks up weights by source name, using ``default_weight`` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        names = F.lit(list(weights)).cast("array<string>")
        values = F.lit(list(map(float, weights.values())))
        mapped_weight = F.try_element_at(
            F.map_from_arrays(names, values), F.col("source")
        )
        return sources.withColumn(
            "weight", F.coalesce(mapped_weight, F.lit(float(default_weight)))
        )

    return add_weights


def make_round_robin_weigher(*weights: float) -> Callable[[DataFrame], DataFrame]:
    """Return a weigher that assigns ``weights`` round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        prefix_bucket = F.struct("unnamed", F.substring("source", 1, 3))
        ranked = with_running_aggregates(
            flagged,
            [],
            ["unnamed", "source"],
            prefix_bucket,
            turn=running_sum(F.lit(1)),
        )
        weight = F.lit([float(value) for value in weights])[
            ((F.col("turn") - 1) % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def materialize_mixture(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """Return each draw's ``shard``, ``position`` and ``document``, a row of ``docs`` truncated to the sampled words.

    Each shard is sorted within a single partition. ``docs`` is deduplicated on id, source and text before the join.
    """
    join_key = F.struct("doc_id", "fingerprint").alias("key")
    keyed_docs = docs.select(
        "doc_id",
        _document_fingerprint().alias("fingerprint"),
        F.struct("*").alias("row"),
    ).select(join_key, "row")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed_docs.withColumn("copy", row_number).filter("copy = 1")
    joined = draws.select(join_key, "shard", "position", "size", "words").join(
        deduplicated, "key"
    )
    # Use a zero-width split after each word to preserve the original whitespace.
    segments = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    truncated_text = F.array_join(F.slice(segments, 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    result = joined.select(
        "shard", "position", F.col("row").withField("text", text).alias("document")
    )
    return result.repartition(
        shuffle_partitions(docs.sparkSession), "shard"
    ).sortWithinPartitions("shard", "position")


def _document_fingerprint() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    sources = sources.withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    max_words = max_epochs * F.col("source_size")
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_words <= words_per_weight * weight)
        stats = sources.agg(
            F.count_if(is_capped).alias("stopped"),
            (
                share * F.sum("source_size")
                - F.sum(F.when(is_capped, max_words).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if stats.stopped == num_capped or not stats.weight:
            break
        words_per_weight = max(words_per_weight, stats.words / stats.weight)
        num_capped = stats.stopped
    target = F.least(max_words.cast("double"), words_per_weight * weight)
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents by a seeded hash and add ``offset``, the number of preceding words."""
    num_buckets = 4 * shuffle_partitions(doc_sizes.sparkSession)
    hashed = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "fingerprint"))
    hashed = hashed.withColumn("slice", F.pmod("lot", F.lit(1 << 16)))
    range_bucket = F.expr(f"slice * {num_buckets} div {1 << 16}")
    offset = running_sum(F.col("size"))
    result = with_running_aggregates(
        hashed,
        ["source"],
        ["slice", "lot", "doc_id"],
        range_bucket,
        include_current=False,
        offset=offset,
    )
    return result.drop("lot", "slice")


def _expand_epochs(
    streams: DataFrame, max_epochs: int, whole_documents: bool
) -> DataFrame:
    """Return one row per document and epoch in which it is sampled, with its ``start`` offset in the source stream."""
    exploded = streams.filter("size > 0").selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    with_start = exploded.withColumn("start", F.expr("epoch * source_size + offset"))
    words_expr = (
        "if(2 * (quota - start) >= size, size, 0)"
        if whole_documents
        else "least(size, quota - start)"
    )
    return with_start.withColumn("words", F.expr(words_expr)).filter("words > 0")


def _compute_block_quotas(
    sources: DataFrame, block_words: int, colours: int
) -> DataFrame:
    """Compute each source's number of ``blocks``, hash bucket (``colour``) and ``first_block`` index in that bucket."""
    quotas = sources.filter("quota > 0").selectExpr(
        "source",
        f"pmod(xxhash64(source), {colours}) AS colour",
        f"(quota + {block_words - 1}) div {block_words} AS blocks",
    )
    cumulative_blocks = F.sum("blocks").over(
        Window.partitionBy("colour").orderBy("source")
    )
    return quotas.withColumn("first_block", cumulative_blocks - F.col("blocks"))


def _assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every (``colour``, ``block``) pair. Each stage expands eight levels of the tree."""
    bucket_sizes = quotas.groupBy("colour").agg(F.sum("blocks").alias("blocks"))
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    num_shards = max(math.ceil(total_blocks / shard_blocks), 1)
    nodes = bucket_sizes.selectExpr(
        "0L AS first_shard",
        f"{num_shards}L AS end_shard",
        "colour",
        "0L AS first_slot",
        "blocks",
    )
    split_fn = partial(_split_node, total_blocks, num_shards, seed)
    for _ in range(0, (num_shards - 1).bit_length(), _LEVELS_PER_STAGE):
        nodes = nodes.groupBy("first_shard").applyInArrow(
            lambda node: split_fn(node), _NODE_SCHEMA
        )
    slot_expr = "explode(sequence(first_slot, first_slot + blocks - 1)) AS slot"
    slots = nodes.selectExpr("first_shard AS shard", "colour", slot_expr)
    block = F.expr(f"pmod(slot * {_STRIDE} + hash({seed}, colour), blocks)")
    return lookup(slots, bucket_sizes, ["colour"]).select(
        "colour", block.alias("block"), "shard"
    )


def _split_node(total: int, shards: int, seed: int, node: pa.Table) -> pa.Table:
    """Split a node into its descendants. Each node covers a range of shards and a range of slots in each bucket."""
    node = node.sort_by("colour")

    def split_range(
        start: int,
        end: int,
        first_slots: np.ndarray,
        block_counts: np.ndarray,
        levels: int,
    ) -> Iterator[pa.Table]:
        if not levels or end - start == 1:
            non_empty = np.flatnonzero(block_counts)
            shard_range = {
                "first_shard": np.full(len(non_empty), start),
                "end_shard": np.full(len(non_empty), end),
            }
            quotas = {
                "colour": node["colour"].take(non_empty),
                "first_slot": first_slots[non_empty],
                "blocks": block_counts[non_empty],
            }
            yield pa.table(shard_range | quotas)
            return
        middle = (start + end) // 2
        left_capacity = middle * total // shards - start * total // shards
        left_counts = np.random.default_rng(
            [seed % (1 << 64), start, end]
        ).multivariate_hypergeometric(block_counts, left_capacity)
        yield from split_range(start, middle, first_slots, left_counts, levels - 1)
        yield from split_range(
            middle,
            end,
            first_slots + left_counts,
            block_counts - left_counts,
            levels - 1,
        )

    start = node["first_shard"][0].as_py()
    end = node["end_shard"][0].as_py()
    first_slots = node["first_slot"].to_numpy()
    block_counts = node["blocks"].to_numpy()
    return pa.concat_tables(
        split_range(start, end, first_slots, block_counts, _LEVELS_PER_STAGE)
    )
