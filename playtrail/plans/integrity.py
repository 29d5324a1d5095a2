"""Integrity checks for catalog problems that distort the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.measures import total
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import with_island_numbers
from playtrail.plans.catalog import Catalog
from playtrail.sources.scratch import materialize


def _plays_per_track(plays: DataFrame) -> DataFrame:
    return (
        plays.filter("track_id IS NOT NULL")
        .groupBy("track_id")
        .agg(F.count("*").alias("plays"))
    )


def find_orphan_references(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Return foreign keys with no matching catalog row, with counts of referring rows and affected plays."""

    def count_references(
        df: DataFrame, primary_key: str, incoming_refs: DataFrame, foreign_key: str
    ) -> DataFrame:
        joined_df = df.join(
            incoming_refs.selectExpr(f"id AS {primary_key}", "plays"),
            primary_key,
            "left",
        )
        return (
            joined_df.filter(F.isnotnull(foreign_key))
            .groupBy(F.col(foreign_key).alias("id"))
            .agg(F.count("*").alias("referring_rows"), total("plays").alias("plays"))
        )

    track_refs = materialize(_plays_per_track(plays)).selectExpr(
        "track_id AS id", "plays AS referring_rows", "plays"
    )
    album_refs = count_references(catalog.tracks, "track_id", track_refs, "album_id")
    artist_refs = count_references(catalog.albums, "album_id", album_refs, "artist_id")
    checks = {
        "tracks": (track_refs, catalog.tracks.select("track_id")),
        "albums": (album_refs, catalog.albums.select("album_id")),
        "artists": (artist_refs, catalog.artists.select("artist_id")),
    }
    orphans = (
        refs.join(stored_ids.toDF("id"), "id", "left_anti").selectExpr(
            f"'{name}' AS missing_table", "id AS missing_id", "referring_rows", "plays"
        )
        for name, (refs, stored_ids) in checks.items()
    )
    return reduce(DataFrame.unionByName, orphans)


def find_duplicate_recordings(
    plays: DataFrame, tracks: DataFrame, albums: DataFrame, tolerance_ms: int = 2000
) -> DataFrame:
    """Return tracks that are releases of the same recording, using the smallest track id as ``recording_id``.

    Duplicates share an artist and a name, ignoring case and leading or trailing spaces, and their
    sorted durations have no gap larger than ``tolerance_ms``. Grouping the durations with
    gaps-and-islands avoids comparing tracks pairwise.
    """
    candidates = (
        lookup(tracks, albums.select("album_id", "artist_id"), ["album_id"], "inner")
        .selectExpr(
            "track_id", "artist_id", "lower(trim(track_name)) AS title", "duration_ms"
        )
        .filter("artist_id IS NOT NULL AND title != '' AND duration_ms IS NOT NULL")
    )
    recording_key = ["artist_id", "title", "take"]
    islands = with_island_numbers(
        candidates, recording_key[:2], F.col("duration_ms"), tolerance_ms, "take"
    )
    track_plays = materialize(
        islands.join(_plays_per_track(plays), "track_id", "left").fillna({"plays": 0})
    )
    recordings = track_plays.groupBy(*recording_key).agg(
        F.min("track_id").alias("recording_id"),
        F.count("*").alias("track_count"),
        F.sum("plays").alias("recording_plays"),
    )
    return lookup(
        track_plays, recordings.filter("track_count > 1"), recording_key, "inner"
    ).select("track_id", "recording_id", "track_count", "plays", "recording_plays")
