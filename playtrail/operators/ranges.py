"""Dyadic decomposition of integer ranges into aligned blocks.

Block ``n`` at level ``k`` covers the ``2**k`` integers starting at ``n * 2**k``. Any range is the disjoint
union of at most two blocks per level, so a range total can be computed from those blocks' totals alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import lookup, with_shuffle_hint
from playtrail.operators.ranking import top_n_per_group
from playtrail.sources.scratch import ScratchDir, materialize

_DEPTH_GROWTH_FACTOR = 6


def with_enclosing_blocks(
    df: DataFrame, position: str, max_level: int | str
) -> DataFrame:
    """Explode each row into one row per ``level``, with the ``block`` that contains its position."""
    levels = df.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
    return levels.selectExpr("*", f"shiftright({position}, level) AS block")


def with_covering_blocks(
    df: DataFrame, start: str, end: str, max_level: int | str
) -> DataFrame:
    """Explode each row into the ``level, block`` pairs that cover its range from ``start`` to ``end``, inclusive.

    A block is selected if the range contains it but not its parent. Below ``max_level``, only the
    two outermost blocks can qualify.
    """

    def is_contained(block: str, level: str) -> str:
        return f"shiftleft({block}, {level}) >= {start} AND shiftleft({block} + 1, {level}) <= {end} + 1"

    boundary_blocks = f"-shiftright(-{start}, level), shiftright({end} + 1, level) - 1"
    return (
        df.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
        .selectExpr(
            "*",
            f"explode(if(level = {max_level}, sequence({boundary_blocks}), array_distinct(array({boundary_blocks})))) AS block",
        )
        .filter(is_contained("block", "level"))
        .filter(
            f"level = {max_level} OR NOT ({is_contained('shiftright(block, 1)', 'level + 1')})"
        )
    )


def top_k_per_range(
    counts: DataFrame,
    range_blocks: DataFrame,
    block: Sequence[str],
    range_key: Sequence[str],
    length: int,
) -> DataFrame:
    """Return the exact top ``length`` entries by plays in each range, without aggregating every entry per range.

    ``counts`` holds ``plays`` per block, ``entry_id`` and any name columns; ``range_blocks`` lists the blocks
    of each range. Only the top entries of each block are scanned. An unseen entry's total is at most the sum
    of each block's highest unscanned count, so a range is resolved once its k-th entry exceeds that threshold.
    The scan depth grows for unresolved ranges. This is the threshold algorithm of Fagin, Lotem and Naor (2001).
    """
    entry_cols = counts.drop(*block, "plays").columns
    rank_order = [F.desc("plays"), "entry_id"]

    def sum_plays(df: DataFrame) -> DataFrame:
        return df.groupBy(*range_key, *entry_cols).agg(F.sum("plays").alias("plays"))

    with ScratchDir(counts.sparkSession) as scratch:
        counts, range_blocks = scratch.keep(counts), scratch.keep(range_blocks)
        unresolved, depth, candidate_dfs = (
            range_blocks,
            length * _DEPTH_GROWTH_FACTOR,
            [],
        )
        while True:
            top_entries = unresolved.join(
                with_shuffle_hint(
                    scratch.keep(top_n_per_group(counts, block, rank_order, depth + 1))
                ),
                list(block),
            )
            partial_totals = scratch.keep(
                sum_plays(top_entries.filter(f"rank_no <= {depth}"))
            )
            thresholds = top_entries.groupBy(*range_key).agg(
                F.expr(f"sum(if(rank_no > {depth}, plays, 0)) AS unseen")
            )
            kth_entries = top_n_per_group(
                partial_totals, range_key, rank_order, length
            ).filter(f"rank_no = {length}")
            bounds, metrics = scratch.keep_and_measure(
                thresholds.join(
                    with_shuffle_hint(kth_entries), list(range_key), "left"
                ).selectExpr(
                    *range_key,
                    "zeroifnull(plays) - unseen AS needed",
                    "unseen = 0 OR needed > 0 AS is_settled",
                ),
                unsettled=F.expr("count_if(NOT is_settled)"),
            )
            candidate_dfs.append(
                lookup(partial_totals, with_shuffle_hint(bounds), range_key).filter(
                    "is_settled AND plays >= needed"
                )
            )
            if not metrics["unsettled"]:
                break
            unresolved = range_blocks.join(
                with_shuffle_hint(bounds.filter("NOT is_settled")),
                list(range_key),
                "left_semi",
            )
            depth *= _DEPTH_GROWTH_FACTOR

        candidates = reduce(DataFrame.union, candidate_dfs).select(
            *range_key, "entry_id"
        )
        candidate_counts = candidates.join(
            with_shuffle_hint(range_blocks), list(range_key)
        ).join(with_shuffle_hint(counts), [*block, "entry_id"])
        return materialize(
            top_n_per_group(sum_plays(candidate_counts), range_key, rank_order, length)
        )
