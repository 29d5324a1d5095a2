"""Data quality checks for the stored catalog and health checks for past ingest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import integrity, run_health
from playtrail.queries.common import read_catalog
from playtrail.sources.warehouse import read_table


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced tracks, albums and artists that are missing from the catalog, with affected play counts."""
    return integrity.find_orphan_references(
        read_table(spark, data_dir, "plays"), read_catalog(spark, data_dir)
    )


ORPHAN_REFERENCES_SQL = """
SELECT 'tracks' AS missing_table, track_id AS missing_id, count(*) AS referring_rows, count(*) AS plays
FROM plays ANTI JOIN tracks USING (track_id) WHERE track_id IS NOT NULL GROUP BY track_id
UNION ALL
SELECT 'albums', album_id, count(DISTINCT track_id), count(played_at)
FROM tracks ANTI JOIN albums USING (album_id) LEFT JOIN plays USING (track_id)
WHERE album_id IS NOT NULL GROUP BY album_id
UNION ALL
SELECT 'artists', artist_id, count(DISTINCT album_id), count(played_at)
FROM albums ANTI JOIN artists USING (artist_id) LEFT JOIN tracks USING (album_id) LEFT JOIN plays USING (track_id)
WHERE artist_id IS NOT NULL GROUP BY artist_id
"""


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track IDs that are releases of the same recording and therefore split its play count in the top lists."""
    plays, tracks, albums = (
        read_table(spark, data_dir, name) for name in ("plays", "tracks", "albums")
    )
    return integrity.find_duplicate_recordings(plays, tracks, albums)


DUPLICATE_RECORDINGS_SQL = """
WITH RECURSIVE comparable AS (
    SELECT track_id, artist_id, lower(trim(track_name, ' ')) AS title, duration_ms
    FROM tracks JOIN albums USING (album_id) WHERE title <> ''),
matches AS (
    SELECT a.track_id, b.track_id AS other_id FROM comparable a JOIN comparable b USING (artist_id, title)
    WHERE abs(a.duration_ms - b.duration_ms) <= 2000),
chained AS (
    FROM matches UNION SELECT c.track_id, m.other_id FROM chained c JOIN matches m ON m.track_id = c.other_id)
SELECT *, sum(plays) OVER (PARTITION BY recording_id)::BIGINT AS recording_plays
FROM (SELECT track_id, min(other_id) AS recording_id, count(*) AS track_count,
             (SELECT count(*) FROM plays p WHERE p.track_id = chained.track_id) AS plays
      FROM chained GROUP BY track_id HAVING track_count > 1)
"""


def ingest_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct ingest runs from the audit log, flagging unfinished runs and successful runs with a failed write."""
    return run_health.run_outcomes(read_table(spark, data_dir, "etl_logs"))


INGEST_RUN_OUTCOMES_SQL = """
SELECT listener_id, started_at, ended_at,
       CASE WHEN failures > 0 THEN 'failed' WHEN ended_at IS NULL THEN 'unfinished'
            WHEN failed_writes > 0 THEN 'hidden_failure' ELSE 'ok' END AS outcome,
       failed_writes, plays_inserted
FROM (SELECT l.listener_id, s.created_at::TIMESTAMP AS started_at,
             min(l.created_at::TIMESTAMP) FILTER (table_name = 'ALL' AND status IN ('SUCCESS', 'FAILURE')) AS ended_at,
             count(*) FILTER (table_name = 'ALL' AND status = 'FAILURE') AS failures,
             count(*) FILTER (table_name <> 'ALL' AND status = 'FAILURE') AS failed_writes,
             coalesce(sum(row_count) FILTER (table_name = 'plays' AND status = 'SUCCESS'), 0)::BIGINT AS plays_inserted
      FROM (SELECT DISTINCT * FROM etl_logs) l
      ASOF JOIN (SELECT DISTINCT listener_id, created_at FROM etl_logs WHERE table_name = 'ALL' AND status = 'START') s
           ON s.listener_id = l.listener_id AND s.created_at <= l.created_at
      GROUP BY ALL)
"""


def failing_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listeners whose last three or more ingest runs all failed, leaving their play history stale."""
    return run_health.find_failing_listeners(
        read_table(spark, data_dir, "etl_logs"), read_table(spark, data_dir, "plays")
    )


FAILING_LISTENERS_SQL = """
SELECT listener_id, count(DISTINCT created_at) AS failed_runs, min(created_at)::TIMESTAMP AS failing_since,
       success::TIMESTAMP AS last_success_at,
       first(message ORDER BY created_at DESC, message NULLS LAST) AS last_message,
       (SELECT max(played_at)::TIMESTAMP FROM plays p WHERE p.listener_id = l.listener_id) AS last_played_at
FROM (SELECT *, max(created_at) FILTER (status = 'SUCCESS') OVER (PARTITION BY listener_id) AS success
      FROM etl_logs WHERE table_name = 'ALL') l
WHERE status = 'FAILURE' AND (success IS NULL OR created_at > success)
GROUP BY listener_id, success HAVING failed_runs >= 3
"""
