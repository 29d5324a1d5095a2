"""Queries that run an ingest or table merge and return the written data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.clock import to_utc_timestamp_ntz
from playtrail.jobs.audit import LOAD_LOG_TABLE
from playtrail.jobs.ingest import backfill, validate_pages, ingest
from playtrail.operators.joins import lookup
from playtrail.operators.merge import merge_action
from playtrail.plans.catalog import Catalog
from playtrail.plans.cursors import PLAY_KEY, is_after_cursor, with_cursor
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.queries.common import NOW, land_feed, create_temp_warehouse
from playtrail.queries.sql import (
    BACKFILLED_SQL,
    FEED_ITEMS_SQL,
    INGESTED_SQL,
    ITEM_CURSORS_SQL,
)
from playtrail.schemas import SINGLE_ACCOUNT
from playtrail.sources.scratch import ScratchDir, materialize
from playtrail.sources.table import Table, Version
from playtrail.sources.warehouse import read_table


def _with_is_new_flag(table: Table, base_version: Version) -> DataFrame:
    """Return the table's current rows, with ``is_new`` set for those appended after ``base_version``."""
    current_version = table.current()
    existing_rows = table.read_parts(
        current_version,
        [part for part in current_version.parts if part in base_version.parts],
    )
    return existing_rows.selectExpr("*", "false AS is_new").union(
        table.read_added(base_version, current_version).selectExpr("*", "true")
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest feed items after each listener's cursor and return all plays enriched with the updated catalog."""
    warehouse = create_temp_warehouse(spark, data_dir, *LOAD_ORDER, LOAD_LOG_TABLE)
    base_version = warehouse.table("plays").current()
    ingest(warehouse, land_feed(spark, data_dir), now=now)
    plays = _with_is_new_flag(warehouse.table("plays"), base_version)
    return (
        Catalog.read(warehouse.read)
        .describe(plays, keep_unknown_ids=True)
        .select(
            "listener_id",
            to_utc_timestamp_ntz("played_at").alias("played_at"),
            "track_id",
            "is_new",
            "track_name",
            "duration_ms",
            "popularity",
            "album_id",
            "album_name",
            "artist_id",
            "artist_name",
        )
    )


INCREMENTAL_INGEST_SQL = f"""
WITH {INGESTED_SQL}
SELECT p.*, track_name, duration_ms, popularity, t.album_id, album_name, b.artist_id, artist_name
FROM loaded_plays p
LEFT JOIN loaded_tracks t USING (track_id)
LEFT JOIN loaded_albums b USING (album_id)
LEFT JOIN loaded_artists USING (artist_id)
"""


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four tables from the full feed and return each written track with its play count."""
    warehouse = create_temp_warehouse(spark, data_dir)
    backfill(warehouse, land_feed(spark, data_dir))
    play_counts = warehouse.read("plays").groupBy("track_id").count()
    return lookup(
        Catalog.read(warehouse.read).details(), play_counts, ["track_id"]
    ).select(
        "track_id",
        "track_name",
        "album_id",
        "duration_ms",
        "popularity",
        "album_name",
        "album_release_date",
        "artist_id",
        "artist_name",
        F.zeroifnull("count").alias("plays"),
    )


FIRST_LOAD_SQL = f"""
WITH {FEED_ITEMS_SQL},
written_plays AS (SELECT DISTINCT ON (listener_id, played_at) track_id FROM items ORDER BY seq)
SELECT t.track_id, newest.track_name, t.album_id, t.duration_ms, newest.popularity,
       b.album_name, b.album_release_date, b.artist_id, a.artist_name,
       (SELECT count(*) FROM written_plays p WHERE p.track_id = t.track_id) AS plays
FROM (SELECT DISTINCT ON (track_id) * FROM items ORDER BY seq) t
JOIN (SELECT DISTINCT ON (track_id) * FROM items ORDER BY seq DESC) newest ON newest.track_id = t.track_id
JOIN (SELECT DISTINCT ON (album_id) * FROM items ORDER BY seq) b ON b.album_id = t.album_id
JOIN (SELECT DISTINCT ON (artist_id) * FROM items ORDER BY seq) a ON a.artist_id = b.artist_id
"""


def single_account_ingest(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run an initial ingest that treats the feed as a single account, with plays keyed by timestamp only."""
    warehouse = create_temp_warehouse(spark, data_dir)
    ingest(warehouse, land_feed(spark, data_dir), now=now, by=SINGLE_ACCOUNT)
    return lookup(
        warehouse.read("plays"), warehouse.read("tracks"), ["track_id"]
    ).select(
        to_utc_timestamp_ntz("played_at").alias("played_at"),
        "track_id",
        "track_name",
        "popularity",
    )


SINGLE_ACCOUNT_INGEST_SQL = f"""
WITH {FEED_ITEMS_SQL}, passing AS (FROM items WHERE played_at > TIMESTAMP '2024-03-28')
SELECT played_at, track_id, track_name, popularity
FROM (SELECT DISTINCT ON (played_at) played_at, track_id FROM passing ORDER BY seq)
JOIN (SELECT DISTINCT ON (track_id) track_id, track_name, popularity FROM passing ORDER BY seq DESC) USING (track_id)
"""


def _insert_if_absent(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    warehouse = create_temp_warehouse(spark, data_dir, table_name)
    base_version = warehouse.table(table_name).current()
    backfill(warehouse, read_table(spark, data_dir, "feed_pages"), tables=[table_name])
    return _with_is_new_flag(warehouse.table(table_name), base_version)


def artists_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new artists from the feed without updating existing rows and return the resulting table."""
    return _insert_if_absent(spark, data_dir, "artists")


ARTISTS_INSERT_IF_ABSENT_SQL = f"""
WITH {BACKFILLED_SQL}
SELECT *, artist_id NOT IN (SELECT artist_id FROM artists) AS is_new FROM loaded_artists
"""


def albums_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new albums from the feed, each with its first-seen artist, and return the resulting table."""
    return _insert_if_absent(spark, data_dir, "albums")


ALBUMS_INSERT_IF_ABSENT_SQL = f"""
WITH {BACKFILLED_SQL}
SELECT *, album_id NOT IN (SELECT album_id FROM albums) AS is_new FROM loaded_albums
"""


def tracks_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tracks from the feed and return the resulting table with each row's merge action."""
    warehouse = create_temp_warehouse(spark, data_dir, "tracks")
    updatable_values = F.struct("track_name", "popularity")
    pre_merge_tracks = warehouse.read("tracks").select(
        "track_id", updatable_values.alias("before")
    )
    with ScratchDir(spark) as scratch:
        validated_pages = validate_pages(
            warehouse, read_table(spark, data_dir, "feed_pages"), scratch
        )
        backfill(warehouse, validated_pages, tables=["tracks"])
        merged_tracks = warehouse.read("tracks")
        source_counts = materialize(
            validated_pages.feed.items.groupBy("track_id").count()
        )
    action = merge_action(
        F.col("before"), F.when(F.isnotnull("count"), updatable_values)
    )
    joined = merged_tracks.join(pre_merge_tracks, "track_id", "left").join(
        source_counts, "track_id", "left"
    )
    return joined.select(*merged_tracks.columns, action.alias("merge_action"))


TRACKS_UPSERT_SQL = f"""
WITH {BACKFILLED_SQL}
SELECT n.*,
       CASE WHEN o.track_id IS NULL THEN 'inserted'
            WHEN n.track_id NOT IN (SELECT track_id FROM items) THEN 'untouched'
            WHEN n.track_name IS DISTINCT FROM o.track_name OR n.popularity IS DISTINCT FROM o.popularity
                 THEN 'changed'
            ELSE 'matched' END AS merge_action
FROM loaded_tracks n LEFT JOIN tracks o ON o.track_id = n.track_id
"""


def plays_backfill_merge(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill plays from the full feed and return the inserted rows, flagging those the cursor would filter out."""
    warehouse = create_temp_warehouse(spark, data_dir, "plays")
    plays_table = warehouse.table("plays")
    base_version = plays_table.current()
    with ScratchDir(spark) as scratch:
        validated_pages = validate_pages(
            warehouse, read_table(spark, data_dir, "feed_pages"), scratch
        )
        backfill(warehouse, validated_pages, tables=["plays"])
        first_page_ids = materialize(
            validated_pages.feed.items.groupBy(*PLAY_KEY).agg(
                F.min("page_id").alias("page_id")
            )
        )
    inserted = with_cursor(
        plays_table.read_added(base_version).join(first_page_ids, list(PLAY_KEY)),
        plays_table.read(base_version),
        now,
    )
    return inserted.select(
        "listener_id",
        to_utc_timestamp_ntz("played_at").alias("played_at"),
        "track_id",
        "page_id",
        (~is_after_cursor()).alias("was_behind_cursor"),
    )


PLAYS_BACKFILL_MERGE_SQL = f"""
WITH {FEED_ITEMS_SQL}, {ITEM_CURSORS_SQL}
SELECT DISTINCT ON (listener_id, played_at)
       listener_id, played_at, track_id, page_id, played_at <= cursor_at AS was_behind_cursor
FROM judged i
WHERE NOT EXISTS (FROM plays p WHERE p.listener_id = i.listener_id AND p.played_at::TIMESTAMP = i.played_at)
ORDER BY seq
"""
