"""The fact table: every play with its track, album, artist and local calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    LOCAL_UTC_OFFSET_HOURS,
    calendar_columns,
    to_local_timestamp,
    to_utc_timestamp_ntz,
)
from playtrail.operators.joins import lookup
from playtrail.operators.merge import overwrite_rows
from playtrail.operators.time_ranges import join_details_by_time_range
from playtrail.plans.catalog import Catalog
from playtrail.schemas import PER_LISTENER, history_key_columns


def build_fact(
    plays: DataFrame, catalog: Catalog, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Build the fact table with one row per play and ``played_at`` in local time.

    Ids come from the catalog, so a play of an unknown track is retained with a null ``track_id``.
    """
    return catalog.describe(local_plays(plays, offset_hours)).withColumns(
        calendar_columns("played_at")
    )


def local_plays(
    plays: DataFrame, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Select the play columns used by the fact table: the history key, ``played_at`` in local time, and ``track_id``."""
    return plays.select(
        *history_key_columns(plays),
        to_local_timestamp("played_at", offset_hours).alias("played_at"),
        "track_id",
    )


def pack_track_details(details: DataFrame) -> DataFrame:
    """Pack each row into a ``details`` struct, keyed by ``track_id``."""
    return details.select("track_id", F.struct("*").alias("details"))


def build_range_partitioned_fact(
    localized_plays: DataFrame, details: DataFrame, track_count: int
) -> DataFrame:
    """Build the fact table in its storage layout: partitioned by time range and track bucket, sorted by track.

    ``localized_plays`` comes from ``local_plays``. ``details`` has about ``track_count`` rows, in the
    format returned by ``pack_track_details``.
    """
    enriched = join_details_by_time_range(
        localized_plays, "played_at", "track_id", details, track_count
    )
    return enriched.withColumns(calendar_columns("played_at"))


def sort_newest_first(fact: DataFrame) -> DataFrame:
    """Sort fact rows as on a history page: by listener, then by ``played_at`` descending."""
    return fact.orderBy(*history_key_columns(fact), F.desc("played_at"))


def changed_tracks(old_catalog: Catalog, new_catalog: Catalog) -> DataFrame:
    """Return the ids of tracks whose details differ between catalogs, with ``was_missing`` set for new tracks."""
    old_details, new_details = (
        catalog.details().select("track_id", F.struct("*").alias(name))
        for name, catalog in (("before", old_catalog), ("details", new_catalog))
    )
    changed = old_details.join(new_details, "track_id", "full").filter(
        "NOT before <=> details"
    )
    return changed.select("track_id", F.isnull("before").alias("was_missing"))


def patch_fact(
    fact: DataFrame,
    catalog: Catalog,
    updated_tracks: DataFrame,
    resolved_plays: DataFrame,
    new_plays: DataFrame,
) -> DataFrame:
    """Refresh the details of fact rows for ``updated_tracks`` and insert ``new_plays``, which are in local time.

    ``updated_tracks`` comes from ``changed_tracks``. Fact rows whose track was missing have a null ``track_id``.
    ``resolved_plays`` holds the plays whose track is now known, and is matched against only those few rows.
    The added ``change_type`` column is ``insert``, ``update`` or null.
    """
    flagged_details = pack_track_details(catalog.details()).join(
        updated_tracks.selectExpr("track_id", "'update' AS updated"), "track_id", "full"
    )
    details = flagged_details.select(
        "track_id", F.struct("details.*", "updated").alias("details")
    )
    stored_plays = fact.select(*resolved_plays.columns)
    backfilled_plays = overwrite_rows(
        stored_plays.filter("track_id IS NULL"),
        resolved_plays,
        [*history_key_columns(fact), "played_at"],
    )
    existing_plays = stored_plays.filter("track_id IS NOT NULL").unionByName(
        backfilled_plays
    )
    merged = existing_plays.unionByName(
        new_plays.withColumn("inserted", F.lit("insert")), allowMissingColumns=True
    )
    patched = build_range_partitioned_fact(merged, details, catalog.tracks.count())
    return patched.select(
        *fact.columns, F.coalesce("inserted", "updated").alias("change_type")
    )


def enrich_plays(
    plays: DataFrame, catalog: Catalog, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Convert plays to local time and add the main catalog details, preserving the original ``track_id``.

    ``is_complete`` is true if the track, its album and that album's artist were all found.
    """
    return catalog.describe(plays.withColumn("own_track_id", F.col("track_id"))).select(
        *history_key_columns(plays),
        to_local_timestamp("played_at", offset_hours).alias("played_at"),
        F.col("own_track_id").alias("track_id"),
        "track_name",
        "duration_ms",
        "album_name",
        "artist_id",
        "artist_name",
        F.isnotnull("artist_id").alias("is_complete"),
    )


def localize_to_listener_zones(
    plays: DataFrame, listeners: DataFrame, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Convert plays to each listener's time zone and add local calendar columns.

    A zone is valid if it is ``UTC`` or an exact IANA name containing a slash. Otherwise the fixed offset is used.
    """
    # The JVM also resolves the SystemV names, which the IANA database has dropped.
    valid_zones = listeners.filter(
        """(time_zone = 'UTC' OR time_zone LIKE '%/%' AND time_zone NOT LIKE 'SystemV/%')
           AND try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"""
    )
    hours, minutes = divmod(round(abs(offset_hours) * 60), 60)
    fallback_zone = f"{'-' if offset_hours < 0 else '+'}{hours:02d}:{minutes:02d}"
    listener_local_time = F.convert_timezone(
        F.lit("UTC"), F.col("time_zone"), to_utc_timestamp_ntz("played_at")
    )
    localized = lookup(
        plays, valid_zones.select("listener_id", "time_zone"), PER_LISTENER
    ).select(
        "listener_id",
        to_utc_timestamp_ntz("played_at").alias("played_at_utc"),
        "track_id",
        F.coalesce("time_zone", F.lit(fallback_zone)).alias("zone_used"),
        F.coalesce(
            listener_local_time, to_local_timestamp("played_at", offset_hours)
        ).alias("played_at_local"),
    )
    return localized.withColumns(calendar_columns("played_at_local")).drop(
        "played_day", "played_month"
    )
