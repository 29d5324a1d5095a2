"""Normalize flat feed items into the four stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playtrail.schemas import PER_LISTENER, declared_schema

# Load plays last: cursors are derived from them, so a run that fails earlier is safe to retry.
LOAD_ORDER = ("artists", "albums", "tracks", "plays")


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, its primary key, and the columns updated on upsert."""

    columns: tuple[str, ...]
    keys: tuple[str, ...]
    overwritten: tuple[str, ...] = ()


def table_specs(by: Sequence[str] = PER_LISTENER) -> dict[str, TableSpec]:
    """Return the specs of the four tables, in load order."""
    columns = {name: tuple(declared_schema(name, by).names) for name in LOAD_ORDER}
    return {
        "artists": TableSpec(columns["artists"], ("artist_id",)),
        "albums": TableSpec(columns["albums"], ("album_id",)),
        "tracks": TableSpec(
            columns["tracks"], ("track_id",), overwritten=("track_name", "popularity")
        ),
        "plays": TableSpec(columns["plays"], (*by, "played_at")),
    }


def normalize(
    items: DataFrame, by: Sequence[str] = PER_LISTENER
) -> dict[str, DataFrame]:
    """Split items into distinct rows for each table, with the number of source items as ``item_count``.

    Rows are deduplicated on all columns, so a key with conflicting values appears once per version.
    """
    return {
        name: items.groupBy(*spec.columns)
        .count()
        .withColumnRenamed("count", "item_count")
        for name, spec in table_specs(by).items()
    }
