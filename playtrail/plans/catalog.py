"""Catalog dimension tables (tracks, albums and artists) and the joins between them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playtrail.operators.joins import follow, lookup
from playtrail.schemas import SCHEMAS

DETAIL_COLUMNS = (
    "track_id",
    "track_name",
    "duration_ms",
    "popularity",
    "album_id",
    "album_name",
    "album_type",
    "album_release_date",
    "artist_id",
    "artist_name",
)


def _join_dimension(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    return lookup(rows, target, [key])


@dataclass(frozen=True)
class Catalog:
    """The three catalog tables. A track's artist is resolved through its album."""

    tracks: DataFrame
    albums: DataFrame
    artists: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> Catalog:
        """Load the catalog using ``read_table``, which maps a table name to a DataFrame."""
        return cls(read_table("tracks"), read_table("albums"), read_table("artists"))

    def details(self) -> DataFrame:
        """Return one row per stored track with its album and artist, null from the first unmatched join onward."""
        return self._add_album_and_artist(self._needed("tracks"), follow).select(
            *DETAIL_COLUMNS
        )

    def describe(self, rows: DataFrame, keep_unknown_ids: bool = False) -> DataFrame:
        """Replace ``track_id`` with the track's details, null from the first unmatched join onward.

        With ``keep_unknown_ids``, the unmatched foreign key is preserved.

        The three dimensions are joined to each other first, so ``rows`` goes through one join instead of three.
        Adaptive query execution broadcasts the result if it is small enough.
        """
        join_fn = _join_dimension if keep_unknown_ids else follow
        enriched = join_fn(
            rows,
            self._add_album_and_artist(self._needed("tracks"), join_fn),
            "track_id",
        )
        return enriched.selectExpr(
            *(name for name in rows.columns if name != "track_id"), *DETAIL_COLUMNS
        )

    def _add_album_and_artist(
        self, rows: DataFrame, join_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        return join_fn(
            join_fn(rows, self._needed("albums"), "album_id"),
            self._needed("artists"),
            "artist_id",
        )

    def _needed(self, table_name: str) -> DataFrame:
        return getattr(self, table_name).selectExpr(
            *(
                column
                for column in SCHEMAS[table_name].names
                if column in DETAIL_COLUMNS
            )
        )
