"""Queries over the raw feed: pages, items, cursors and data quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtrail.functions.clock import to_utc_timestamp_ntz
from playtrail.jobs.ingest import validate_pages
from playtrail.plans import cursors, feed_quality, polling, track_history
from playtrail.plans.feed import FEED_ORDER, ITEM_COLUMNS, Feed, parse_feed
from playtrail.queries.common import (
    NOW,
    read_catalog,
    read_items,
    create_temp_warehouse,
)
from playtrail.queries.sql import FEED_ITEMS_SQL, ITEM_CURSORS_SQL, PAGE_CURSORS_SQL
from playtrail.sources.scratch import ScratchDir, materialize
from playtrail.sources.warehouse import read_table


def feed_page_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate every page and quarantine invalid ones; with ``strict``, fail if any page is invalid."""
    pages = read_table(spark, data_dir, "feed_pages")
    with ScratchDir(spark) as scratch:
        validated = validate_pages(
            create_temp_warehouse(spark, data_dir), pages, scratch, strict
        )
        return materialize(
            validated.feed.pages.select(
                "page_id", "listener_id", "copies", "status", "item_count"
            )
        )


FEED_PAGE_VALIDATION_SQL = f"""
WITH {FEED_ITEMS_SQL}
SELECT page_id, listener_id, copies, status, if(status = 'malformed', NULL, sent_items)::INT AS item_count
FROM checked_pages
"""


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages into one typed row per item, with ``played_at`` in UTC."""
    items = read_items(spark, data_dir).select(
        *FEED_ORDER, "listener_id", *ITEM_COLUMNS
    )
    return items.withColumn("played_at", to_utc_timestamp_ntz("played_at"))


FEED_FLATTEN_SQL = f"WITH {FEED_ITEMS_SQL} SELECT page_id, item_pos, listener_id, {', '.join(ITEM_COLUMNS)} FROM items"


def ingest_cursors(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each listener's cursor: the timestamp from which the next feed fetch must start."""
    return cursors.listener_cursors(
        read_table(spark, data_dir, "listeners"),
        read_table(spark, data_dir, "plays"),
        now,
    )


INGEST_CURSORS_SQL = """
SELECT listener_id, last_played_at, epoch_ms(cursor_at) AS cursor_ms, cursor_at, last_played_at IS NULL AS is_fallback
FROM (SELECT listener_id, max(played_at)::TIMESTAMP AS last_played_at,
             coalesce(date_trunc('millisecond', last_played_at - INTERVAL 30 MINUTE),
                      TIMESTAMP '2024-03-28') AS cursor_at
      FROM listeners FULL JOIN plays USING (listener_id) GROUP BY listener_id)
"""


def feed_item_outcomes(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Classify each feed item as an ingest run would: too old, already stored, duplicate or new."""
    items = materialize(
        read_items(spark, data_dir).select(*FEED_ORDER, *cursors.PLAY_KEY, "track_id")
    )
    return cursors.classify_items(items, read_table(spark, data_dir, "plays"), now)


FEED_ITEM_OUTCOMES_SQL = f"""
WITH {FEED_ITEMS_SQL}, {ITEM_CURSORS_SQL}
SELECT page_id, item_pos, i.listener_id, i.played_at, i.track_id,
       CASE WHEN i.played_at <= cursor_at THEN 'too_old' WHEN p.listener_id IS NOT NULL THEN 'stored'
            WHEN row_number() OVER same_key > 1 THEN 'repeat' ELSE 'new' END AS outcome,
       CASE outcome WHEN 'stored' THEN p.track_id IS DISTINCT FROM i.track_id
                    WHEN 'repeat' THEN first(i.track_id) OVER same_key <> i.track_id
                    ELSE false END AS other_track_kept
FROM judged i LEFT JOIN plays p ON p.listener_id = i.listener_id AND p.played_at::TIMESTAMP = i.played_at
WINDOW same_key AS (PARTITION BY i.listener_id, i.played_at ORDER BY seq)
"""


def poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each page as a separate ingest run with an advancing cursor, and return the outcomes."""
    feed = parse_feed(read_table(spark, data_dir, "feed_pages")).with_item_columns(
        "played_at"
    )
    return cursors.poll_outcomes(
        Feed(materialize(feed.rows)), read_table(spark, data_dir, "plays")
    )


POLL_REPLAY_SQL = f"""
WITH RECURSIVE {FEED_ITEMS_SQL}, {ITEM_CURSORS_SQL}, {PAGE_CURSORS_SQL},
added AS (
    SELECT min(page_id) AS page_id FROM passing i
    WHERE NOT EXISTS (FROM plays p WHERE p.listener_id = i.listener_id AND p.played_at::TIMESTAMP = i.played_at)
    GROUP BY listener_id, played_at)
SELECT page_id, c.listener_id, epoch_ms(cursor_at) AS cursor_ms,
       if(c.status IN ('ok', 'empty'), 'SUCCESS', 'FAILURE') AS status,
       if(c.status = 'ok', sent_items, 0) AS item_count,
       (SELECT count(*) FROM passing WHERE passing.page_id = c.page_id) AS passed,
       (SELECT count(*) FROM added WHERE added.page_id = c.page_id) AS inserted
FROM checked_pages c JOIN polls USING (page_id)
"""


def safe_poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's safe polling interval: the shortest time in which their plays overflowed a feed page."""
    return polling.shortest_overflow_intervals(read_table(spark, data_dir, "plays"))


SAFE_POLL_INTERVALS_SQL = """
SELECT DISTINCT ON (listener_id) *
FROM (SELECT listener_id,
             (lead(epoch_us(played_at), 50) OVER (PARTITION BY listener_id ORDER BY played_at) - epoch_us(played_at))
                 / 1e6 AS overflow_seconds,
             played_at::TIMESTAMP AS overflow_started_at
      FROM plays)
WHERE overflow_seconds IS NOT NULL ORDER BY overflow_seconds, overflow_started_at
"""


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist, album, track and play keys that appear in the feed with conflicting values."""
    return feed_quality.find_key_conflicts(
        materialize(read_items(spark, data_dir).select("listener_id", *ITEM_COLUMNS))
    )


FEED_KEY_CONFLICTS_SQL = f"""
WITH {FEED_ITEMS_SQL}
SELECT table_name, key_text, count(DISTINCT content) AS versions, count(*) AS item_count
FROM (SELECT 'artists' AS table_name, artist_id AS key_text, json_array(artist_name) AS content FROM items
      UNION ALL SELECT 'albums', album_id,
          json_array(album_name, album_type, album_release_date, album_release_date_precision, artist_id) FROM items
      UNION ALL SELECT 'tracks', track_id, json_array(track_name, album_id, duration_ms, popularity) FROM items
      UNION ALL SELECT 'plays', listener_id || ':' || epoch_us(played_at), json_array(track_id) FROM items)
GROUP BY ALL HAVING versions > 1
"""


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored catalog values that differ from the latest feed values, in columns that loads never update."""
    items = materialize(read_items(spark, data_dir).select(*FEED_ORDER, *ITEM_COLUMNS))
    return feed_quality.detect_catalog_drift(items, read_catalog(spark, data_dir))


def _catalog_drift_sql(entity: str, *columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{entity}s' AS table_name, {entity}_id AS id, '{column}' AS column_name,
                   stored.{column}::VARCHAR AS stored_value, newest.{column}::VARCHAR AS sent_value
            FROM {entity}s stored
            JOIN (SELECT DISTINCT ON ({entity}_id) * FROM items ORDER BY seq DESC) newest USING ({entity}_id)
            WHERE stored_value IS DISTINCT FROM sent_value"""
        for column in columns
    )


CATALOG_DRIFT_SQL = f"""
WITH {FEED_ITEMS_SQL}
{_catalog_drift_sql("artist", "artist_name")} UNION ALL
{_catalog_drift_sql("album", "album_name", "album_type", "album_release_date", "album_release_date_precision", "artist_id")}
UNION ALL {_catalog_drift_sql("track", "album_id", "duration_ms")}
"""


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields present in the feed, with their null counts and first-seen times."""
    return feed_quality.profile_fields(read_table(spark, data_dir, "feed_pages"))


_KNOWN_FIELDS_SQL = ", ".join(
    f"'{level}.{name}'"
    for level, names in feed_quality.KNOWN_FIELDS.items()
    for name in names
)

FEED_FIELD_CENSUS_SQL = f"""
WITH {FEED_ITEMS_SQL},
objects AS (
    SELECT *, row_number() OVER () AS object_no, count(*) OVER (PARTITION BY object_level) AS object_count
    FROM (SELECT 'page' AS object_level, fetched_at, doc AS object FROM landed
          UNION ALL SELECT 'item', fetched_at, j FROM sent
          UNION ALL SELECT 'track', fetched_at, j -> '$.track' FROM sent
          UNION ALL SELECT 'album', fetched_at, j -> '$.track.album' FROM sent
          UNION ALL SELECT 'artist', fetched_at, unnest(json_extract(j, '$.track.artists[*]')) FROM sent)
    WHERE json_type(object) = 'OBJECT'),
fields AS (
    SELECT DISTINCT ON (object_no, field_name) *
    FROM (SELECT * EXCLUDE (object), unnest(json_keys(object)) AS field_name,
                 unnest(json_type(object, '$.*')) AS kind, generate_subscripts(json_keys(object), 1) AS place
          FROM objects)
    ORDER BY place DESC)
SELECT object_level, field_name, object_count, count(*) AS present_count,
       count(*) FILTER (kind = 'NULL') AS null_count, min(fetched_at) AS first_seen_at,
       (object_level || '.' || field_name) IN ({_KNOWN_FIELDS_SQL}) AS in_schema
FROM fields GROUP BY object_level, field_name, object_count
"""


def track_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each track's name and popularity."""
    table = create_temp_warehouse(spark, data_dir).table("track_versions")
    table.replace(track_history.track_versions(read_items(spark, data_dir)))
    return table.read()


TRACK_VERSION_HISTORY_SQL = f"""
WITH {FEED_ITEMS_SQL},
marked AS (
    SELECT *, lag(seq) OVER sent_order IS NULL OR track_name IS DISTINCT FROM lag(track_name) OVER sent_order
              OR popularity IS DISTINCT FROM lag(popularity) OVER sent_order AS opens
    FROM items WINDOW sent_order AS (PARTITION BY track_id ORDER BY seq)),
versions AS (
    SELECT track_id, version_no, track_name, popularity, arg_min(fetched_at, seq) AS valid_from, count(*) AS item_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY track_id ORDER BY seq) AS version_no FROM marked)
    GROUP BY ALL)
SELECT * EXCLUDE (item_count), lead(valid_from) OVER (PARTITION BY track_id ORDER BY version_no) AS valid_to, item_count
FROM versions
"""


def popularity_at_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play in the feed with its track's popularity as of the play time, and the latest value."""
    return track_history.popularity_as_of_play(read_items(spark, data_dir))


POPULARITY_AT_PLAY_TIME_SQL = f"""
WITH {FEED_ITEMS_SQL}
SELECT p.listener_id, p.played_at, p.track_id, o.popularity AS popularity_then, o.fetched_at AS observed_at,
       n.popularity AS popularity_now
FROM (SELECT DISTINCT ON (listener_id, played_at) * FROM items ORDER BY seq) p
ASOF LEFT JOIN (SELECT DISTINCT ON (track_id, fetched_at) * FROM items WHERE popularity IS NOT NULL ORDER BY seq DESC) o
     ON o.track_id = p.track_id AND o.fetched_at <= p.played_at
JOIN (SELECT DISTINCT ON (track_id) * FROM items ORDER BY seq DESC) n ON n.track_id = p.track_id
"""
