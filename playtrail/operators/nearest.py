"""Exact k-nearest-neighbour search over sets by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import lookup, with_shuffle_hint
from playtrail.operators.ranking import top_n_per_group
from playtrail.operators.sets import (
    JACCARD_SQL,
    ROUNDING_TOLERANCE_FACTOR,
    set_fingerprint,
    tiled_join,
)
from playtrail.session import shuffle_partitions
from playtrail.sources.scratch import ScratchDir, materialize

_MASK_BITS = 64
_BUCKET_SIZE = 256
_MATCHES_PER_TASK = 2_000_000


def top_k_similar_sets(members: DataFrame, k: int, min_shared: int = 2) -> DataFrame:
    """Find each set's exact ``k`` nearest neighbours among the sets sharing at least ``min_shared`` elements.

    Returns ``set_id, rank_no, other_id, shared, similarity``; ties are broken by the smaller id.

    Length filtering: similarity cannot exceed the ratio of the two set sizes, so the first pass only
    compares sets of similar size. Its k-th best similarity is a lower bound, and the second pass
    searches only the size bands that could reach that bound.

    Prefix filtering: a neighbour that must share ``t`` elements is still found if ``t - 1`` elements
    are not probed, so each set skips its most frequent ones. Each set stores a bitmask of which of the
    64 most frequent elements it contains, and the overlap on skipped elements is computed from two masks.
    The remaining pairs can still be quadratic in an element's frequency, so they use a tiled join.

    Individual candidate pairs are never shuffled. Each element's posting list is joined to its probes in
    buckets, which are only exploded in the task that counts overlaps and keeps the top matches.
    """
    with ScratchDir(members.sparkSession) as scratch:
        members = scratch.keep(members)
        frequencies = scratch.keep(
            members.groupBy("element").agg(F.count("*").alias("reach"))
        )
        most_frequent = top_n_per_group(
            frequencies, [], [F.desc("reach"), "element"], _MASK_BITS
        )
        bit_positions = most_frequent.selectExpr("element", "rank_no - 1 AS bit")
        members = lookup(
            members,
            with_shuffle_hint(
                frequencies.join(F.broadcast(bit_positions), "element", "left")
            ),
            ["element"],
        )
        members = scratch.keep(members)
        sets = members.groupBy("set_id").agg(
            F.count("*").alias("size"),
            set_fingerprint(),
            F.sort_array(F.collect_list("bit")).alias("bits"),
        )
        sets, metrics = scratch.keep_and_measure(
            sets.filter(F.col("size") >= min_shared).withColumn(
                "band", _size_band(F.col("size"))
            ),
            largest=F.coalesce(F.max("size"), F.lit(1)),
        )
        # Among identical sets, only the k + 1 smallest ids can appear in any result.
        candidates = top_n_per_group(sets, ["kind"], ["set_id"], k + 1).withColumn(
            "mask", _bitmask(F.col("bits"))
        )
        buckets = scratch.keep(
            _build_buckets(
                lookup(members, with_shuffle_hint(candidates), ["set_id"], "inner")
            )
        )

        def search_bands(bounded_sets: DataFrame, bands: Column) -> DataFrame:
            min_overlap = F.greatest(
                F.ceil(F.expr("size * floor")), F.lit(min_shared)
            ).cast("int")
            skipped_mask = _bitmask(F.slice("bits", 1, min_overlap - 1))
            query_sets = bounded_sets.select(
                "set_id", "size", skipped_mask.alias("left_out"), bands.alias("bands")
            )
            probes = scratch.keep(
                _build_probes(
                    lookup(members, with_shuffle_hint(query_sets), ["set_id"], "inner")
                )
            )
            return _top_k_by_similarity(_count_overlaps(probes, buckets), k, min_shared)

        near_bands = F.expr("sequence(band - 1, band + 1)")
        near_matches = scratch.keep(
            search_bands(sets.withColumn("floor", F.lit(0.0)), near_bands)
        )
        lower_bounds = near_matches.filter(F.col("rank_no") == k).select(
            "set_id", (F.col("similarity") * ROUNDING_TOLERANCE_FACTOR).alias("floor")
        )
        min_size = F.greatest(F.expr("size * floor"), F.lit(1))
        max_size = F.least(F.expr("size / floor"), F.lit(metrics["largest"]))
        far_bands = F.array_except(
            F.sequence(_size_band(min_size), _size_band(max_size)), near_bands
        )
        nearest = _top_k_by_similarity(
            near_matches.union(
                search_bands(lookup(sets, lower_bounds, ["set_id"]), far_bands)
            ),
            k,
            min_shared,
        )
        return materialize(
            nearest.select("set_id", "rank_no", "other_id", "shared", "similarity")
        )


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size))


def _bitmask(bits: Column) -> Column:
    one = F.lit(1).cast("long")
    return F.aggregate(
        bits,
        one - 1,
        lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", one, bit)),
    )


def _build_buckets(members: DataFrame) -> DataFrame:
    """Build an inverted index of sets by element and size band, split into buckets of bounded size."""
    bucket_id = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("reach") / _BUCKET_SIZE))
    posting_list = F.sort_array(
        F.collect_list(F.struct("size", "set_id", "mask"))
    ).alias("sets")
    buckets = members.groupBy("element", "reach", "band", bucket_id).agg(posting_list)
    return buckets.selectExpr(
        "element",
        "reach",
        "band",
        "sets.set_id other_id",
        "sets.size other_size",
        "sets.mask",
    )


def _build_probes(members: DataFrame) -> DataFrame:
    probe_members = members.filter("bit IS NULL OR getbit(left_out, bit) = 0")
    return probe_members.select(
        "set_id",
        "size",
        "left_out",
        "element",
        "reach",
        F.explode("bands").alias("band"),
    )


def _count_overlaps(probes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Count the elements that each query set shares with the sets in the size bands it probes."""
    join_keys = ["element", "band"]
    bucket_stats = buckets.selectExpr(*join_keys, "size(other_size) AS length").join(
        with_shuffle_hint(probes.groupBy(*join_keys).count()), join_keys
    )
    num_matches = bucket_stats.selectExpr("zeroifnull(sum(length * count))").first()[0]
    num_partitions = max(
        shuffle_partitions(probes.sparkSession), num_matches // _MATCHES_PER_TASK
    )
    matches = (
        tiled_join(probes, buckets, join_keys)
        .repartition(num_partitions, "set_id", "band")
        .selectExpr(
            "set_id",
            "band",
            "size",
            "left_out",
            "inline(arrays_zip(other_id, other_size, mask))",
        )
        .filter("set_id != other_id")
    )
    overlap = F.expr("count(*) + max(bit_count(left_out & mask)) AS shared")
    return (
        matches.groupBy("set_id", "band", "size", "other_id", "other_size")
        .agg(overlap)
        .drop("band")
    )


def _top_k_by_similarity(pairs: DataFrame, k: int, min_shared: int) -> DataFrame:
    scored = pairs.filter(F.col("shared") >= min_shared).withColumn(
        "similarity", F.expr(JACCARD_SQL)
    )
    return top_n_per_group(scored, ["set_id"], [F.desc("similarity"), "other_id"], k)
