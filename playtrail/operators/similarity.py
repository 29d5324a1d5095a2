"""Jaccard set similarity self-join using prefix filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import lookup, with_shuffle_hint
from playtrail.operators.ordered import running_sum, with_running_aggregates
from playtrail.operators.sets import (
    JACCARD_SQL,
    ROUNDING_TOLERANCE_FACTOR,
    count_shared_elements,
    set_fingerprint,
    tiled_join,
    members_by_fingerprint,
)
from playtrail.sources.scratch import ScratchDir, materialize

# Number of hash buckets per element frequency, used to sort a set's elements in chunks.
_CHUNKS_PER_SET = 8


def similar_set_pairs(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` elements and a Jaccard similarity of at least ``threshold``.

    Returns ``set_id, other_id, shared, similarity`` with the smaller id first.
    """
    with ScratchDir(members.sparkSession) as scratch:
        members = scratch.keep(members)
        sets = members.groupBy("set_id").agg(
            set_fingerprint(), F.count("*").alias("size")
        )
        sets = scratch.keep(sets.filter(F.col("size") >= min_size))
        # Each candidate pair carries two fingerprints (``kind``), so replace the long hash with its smallest set id.
        representatives = sets.groupBy("kind").agg(F.min("set_id").alias("first"))
        sets = scratch.keep(
            lookup(sets, representatives, ["kind"]).selectExpr(
                "set_id", "first AS kind", "size"
            )
        )
        fingerprint_members = scratch.keep(members_by_fingerprint(members, sets))
        candidates = scratch.keep(
            _prefix_filter_candidates(fingerprint_members, threshold, scratch)
        )

        self_pairs = sets.selectExpr(
            "kind", "size", "kind AS other_kind", "size AS other_size", "size AS shared"
        )
        overlaps = count_shared_elements(candidates, fingerprint_members).unionByName(
            self_pairs.distinct()
        )
        pairs = (
            overlaps.withColumn("similarity", F.expr(JACCARD_SQL))
            .filter(F.col("similarity") >= threshold)
            .join(sets.selectExpr("kind", "set_id AS one"), "kind")
            .join(sets.selectExpr("kind AS other_kind", "set_id AS two"), "other_kind")
            .filter("kind != other_kind OR one < two")
            .selectExpr(
                "least(one, two) AS set_id",
                "greatest(one, two) AS other_id",
                "shared",
                "similarity",
            )
        )
        return materialize(pairs)


def _prefix_filter_candidates(
    fingerprint_members: DataFrame, threshold: float, scratch: ScratchDir
) -> DataFrame:
    """Generate candidate pairs by prefix filtering, following Xiao et al., "Efficient Similarity Joins" (2008).

    With elements sorted by ascending frequency, two similar sets must share an element in their prefixes,
    so frequent elements generate no candidates. A positional filter then prunes most pairs before exact
    counting: the overlap is at most the prefix matches plus the shorter suffix after the last match.
    """
    frequencies = fingerprint_members.groupBy("element").agg(
        F.count("*").alias("reach")
    )
    chunk_key = F.struct(
        "reach", F.pmod(F.xxhash64("element"), _CHUNKS_PER_SET).alias("piece")
    )
    ranked = with_running_aggregates(
        lookup(
            fingerprint_members, with_shuffle_hint(frequencies), ["element"]
        ).withColumn("rarity", chunk_key),
        ["kind"],
        ["rarity", "element"],
        F.col("rarity"),
        descending=True,
        remaining=running_sum(F.lit(1)),
    ).select("element", "reach", "kind", "size", "remaining")
    remaining_fraction = F.when(F.col("reach") > 1, F.col("remaining") / F.col("size"))
    probe_prefixes = scratch.keep(
        ranked.filter(remaining_fraction >= ROUNDING_TOLERANCE_FACTOR * threshold)
    )
    index_prefixes = probe_prefixes.filter(
        remaining_fraction
        >= ROUNDING_TOLERANCE_FACTOR * 2 * threshold / (1 + threshold)
    )
    other_prefixes = probe_prefixes.toDF(
        "element", "reach", "other_kind", "other_size", "other_remaining"
    )
    return (
        tiled_join(index_prefixes, other_prefixes, ["element"])
        .filter(
            f"struct(size, kind) < struct(other_size, other_kind) AND size / other_size >= {threshold}D"
        )
        .groupBy("kind", "size", "other_kind", "other_size")
        .agg(F.expr("count(*) + min(least(remaining, other_remaining)) - 1 AS shared"))
        .filter(F.expr(JACCARD_SQL) >= threshold)
        .drop("shared")
    )
