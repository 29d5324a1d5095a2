"""Operators on sets stored as distinct ``set_id, element`` rows, so a set is never collected into one row.

Identical sets share a fingerprint (the ``kind`` column), so duplicates are compared only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import lookup, with_shuffle_hint
from playtrail.session import shuffle_partitions

# The Jaccard similarity of two sets.
JACCARD_SQL = "shared / (size + other_size - shared)"

# Slightly relaxes a similarity bound so that floating-point error cannot exclude a tie.
ROUNDING_TOLERANCE_FACTOR = 1 - 1e-9

_TILE_SIZE = 256


def set_fingerprint() -> Column:
    """Return an aggregate that computes an order-independent, 128-bit hash of a group's elements."""
    hashes = (F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "element"))) for seed in (1, 2))
    return F.concat_ws("-", *hashes).alias("kind")


def members_by_fingerprint(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``kind, size, element`` rows from one representative set per fingerprint."""
    representatives = sets.groupBy("kind", "size").agg(F.min("set_id").alias("set_id"))
    return lookup(members, representatives, ["set_id"], "inner").drop("set_id")


def tiled_join(
    probes: DataFrame, candidates: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a many-to-many join in tiles, so that no single task produces all the pairs of a hot key.

    Both inputs need a ``reach`` column: an upper bound on either side's row count for the key. Each key's
    rows are hashed into blocks of bounded size, and every pair of blocks becomes a separate join key.
    """
    num_blocks = F.ceil(F.col("reach") / _TILE_SIZE)
    join_keys = [*on, "probe_block", "other_block"]

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        salted = df.withColumn(block_col, F.pmod(F.xxhash64(*df.columns), num_blocks))
        replicated = salted.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), num_blocks - 1))
        ).drop("reach")
        # Use a fixed partition count, because the join does far more work than its input size suggests.
        return replicated.repartition(
            shuffle_partitions(df.sparkSession), *join_keys
        ).hint("merge")

    return assign_tiles(probes, "probe_block", "other_block").join(
        assign_tiles(candidates, "other_block", "probe_block"), join_keys
    )


def count_shared_elements(
    pairs: DataFrame, fingerprint_members: DataFrame
) -> DataFrame:
    """Add the exact intersection size, ``shared``, to distinct pairs of ``kind`` and ``other_kind``."""
    elements = with_shuffle_hint(fingerprint_members.select("kind", "element"))
    return (
        pairs.join(elements, "kind")
        .join(
            elements.withColumnRenamed("kind", "other_kind"),
            ["other_kind", "element"],
            "left_semi",
        )
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared"))
    )
