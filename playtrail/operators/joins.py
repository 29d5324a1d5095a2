"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, side: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to the lookup table ``side``, which must have at most one row per key.

    No join strategy is forced: Spark broadcasts ``side`` if it is small, and otherwise shuffles both
    inputs and splits skewed partitions. Skew join optimization only applies if the join does not share
    its shuffle with an upstream or downstream aggregation. The null-safe comparison hashes differently
    from a ``groupBy`` on the same key, which keeps the join eligible.

    If ``on`` is empty, ``side`` must have at most one row, which is joined to every row.
    """
    if not on:
        return _join_single_row(rows, side, how)
    key_aliases = {key: f"_side_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(side.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_shuffle_hint(side: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to one side of a join so that neither side is broadcast.

    Spark estimates stored data by its compressed size and ignores the rows added by ``explode``,
    so it can mistake many millions of rows for a small table.
    """
    return side.hint("merge")


def salted_lookup(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    salts: int,
    is_frequent: Column | None = None,
) -> DataFrame:
    """Run a salted left ``lookup``, for stateful streams where Spark does not optimize skewed joins.

    Each key's rows are distributed across ``salts`` replicas of ``side``. If ``is_frequent``, a predicate
    on the key, is given, only matching keys are salted.
    """
    num_salts = (
        F.lit(salts) if is_frequent is None else F.when(is_frequent, salts).otherwise(1)
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated = side.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted, with_shuffle_hint(replicated), [*on, "_salt"]).drop("_salt")


def frequent_key_condition(
    rows: DataFrame, key: str, min_support: float = 0.001
) -> Column:
    """Return a predicate matching null and every key that occurs in more than ``min_support`` of the rows.

    False positives are possible, but at most ``1 / min_support`` non-null keys match.
    """
    frequent_keys = rows.select(key).dropna().freqItems([key], min_support).first()[0]
    return F.isnull(key) | F.col(key).isin(frequent_keys)


def follow(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Replace the foreign key ``key`` with the columns of the referenced ``target`` row, including its id.

    These columns are all null if the foreign key is null or unmatched. The join is null-safe, so it
    handles skew in the same way as ``lookup``.
    """
    referencing = rows.withColumnRenamed(key, "_target")
    return referencing.join(target, F.expr(f"_target <=> {key}"), "left").drop(
        "_target"
    )


def _join_single_row(rows: DataFrame, side: DataFrame, how: str) -> DataFrame:
    if how not in ("left", "inner", "left_semi"):
        raise ValueError(f"a lookup without keys cannot be a {how} join")
    joined = rows.withColumn("_side", side.select(F.struct(*side.columns)).scalar())
    if how != "left":
        joined = joined.filter("_side IS NOT NULL")
    return (
        joined.select(*rows.columns)
        if how == "left_semi"
        else joined.select(*rows.columns, "_side.*")
    )
