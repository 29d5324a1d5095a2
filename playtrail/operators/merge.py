"""Operators for merging a batch into a keyed table.

A batch may contain duplicate keys. ``order_by`` names the columns that define row order, so a
merge gives the same result as loading the rows one by one, regardless of partitioning. Duplicates
are collapsed by aggregation before any shuffle or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row of each key, nulls included."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def rows_to_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows an insert-if-absent would add: the first batch row of each key missing from ``target``."""
    return first_per_key(batch, keys, order_by).join(
        target.select(*keys), list(keys), "left_anti"
    )


def overwrite_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``changes`` inserted, replacing all existing rows that have the same keys."""
    return target.join(changes.select(*keys), list(keys), "left_anti").unionByName(
        changes
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return ``target`` with new keys inserted and ``update_cols`` overwritten for existing keys.

    ``update_cols`` are taken from each key's last batch row, even if null. The other columns keep
    their existing values; a new key takes them from its first batch row. The added ``merge_action``
    column records the action applied to each row.
    """
    value_cols = [name for name in target.columns if name not in keys]
    incoming = (
        batch.unionByName(target.limit(0), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first"),
            F.max_by(F.struct(*update_cols), F.struct(*order_by)).alias("_last"),
        )
    )
    existing = target.select(
        *keys,
        F.struct(*value_cols).alias("_stored"),
        F.struct(*update_cols).alias("_replaced"),
    )
    merged = existing.join(incoming, list(keys), "full").select(
        *keys,
        F.coalesce("_stored", "_first").alias("_kept"),
        F.coalesce("_last", "_replaced").alias("_updated"),
        merge_action(F.col("_replaced"), F.col("_last")).alias("merge_action"),
    )
    field_paths = {
        name: f"_updated.{name}" if name in update_cols else f"_kept.{name}"
        for name in value_cols
    }
    return merged.select(
        *(field_paths.get(name, name) for name in target.columns), "merge_action"
    )


def merge_action(existing: Column, incoming: Column) -> Column:
    """Classify the upsert action for a key, given each side's values as a struct, or null if absent."""
    return (
        F.when(F.isnull(existing), "inserted")
        .when(F.isnull(incoming), "untouched")
        .when(F.equal_null(existing, incoming), "matched")
        .otherwise("changed")
    )
