"""Listening behaviour queries: activity, sessions, skips and track transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import audience, sessions
from playtrail.queries.sql import LOCAL_PLAYS_SQL
from playtrail.sources.warehouse import read_table


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-day, 7-day and 28-day active listener counts for every date in the play history."""
    return audience.rolling_active_listeners(read_table(spark, data_dir, "plays"))


ROLLING_ACTIVE_LISTENERS_SQL = f"""
WITH {LOCAL_PLAYS_SQL},
calendar AS (
    SELECT unnest(generate_series(min(played_date), max(played_date), INTERVAL 1 DAY))::DATE AS day FROM local_plays)
SELECT day AS played_date, count(DISTINCT listener_id) FILTER (day = active) AS listeners_1d,
       count(DISTINCT listener_id) FILTER (day - active < 7) AS listeners_7d,
       count(DISTINCT listener_id) AS listeners_28d
FROM calendar LEFT JOIN (SELECT DISTINCT listener_id, played_date AS active FROM local_plays)
     ON active BETWEEN day - 27 AND day
GROUP BY day
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for listener cohorts defined by the month of their first play."""
    return audience.cohort_retention(read_table(spark, data_dir, "plays"))


COHORT_RETENTION_SQL = f"""
WITH {LOCAL_PLAYS_SQL},
cohorts AS (
    SELECT listener_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM local_plays GROUP BY listener_id)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT listener_id) AS active_listeners, active_listeners / cohort_size AS retention
FROM local_plays JOIN cohorts USING (listener_id) GROUP BY cohort_month, months_since, cohort_size
"""


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest and latest streaks of consecutive listening days."""
    return audience.listening_streaks(read_table(spark, data_dir, "plays"))


LISTENING_STREAKS_SQL = f"""
WITH {LOCAL_PLAYS_SQL},
days AS (SELECT DISTINCT listener_id, played_date AS day FROM local_plays),
starts AS (FROM days EXCEPT SELECT listener_id, day + 1 FROM days),
streaks AS (
    SELECT d.listener_id, s.day AS first_day, max(d.day) AS last_day, count(*) AS length
    FROM days d ASOF JOIN starts s ON s.listener_id = d.listener_id AND s.day <= d.day GROUP BY ALL)
SELECT listener_id, sum(length)::BIGINT AS active_days, count(*) AS streak_count, max(length) AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       arg_max(length, last_day) AS latest_days, max(last_day) AS latest_end
FROM streaks GROUP BY listener_id
"""


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, starting a new session after a gap of more than 30 minutes."""
    return sessions.listening_sessions(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "tracks")
    )


LISTENING_SESSIONS_SQL = f"""
WITH {LOCAL_PLAYS_SQL},
paused AS (SELECT *, lag(utc_at) OVER (PARTITION BY listener_id ORDER BY utc_at) AS before_at FROM local_plays),
numbered AS (
    SELECT *, count(*) FILTER (before_at IS NULL OR utc_at > before_at + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY listener_id ORDER BY utc_at) AS session_no
    FROM paused)
SELECT listener_id, session_no, min(local_at) AS started_at, max(local_at) AS ended_at, count(*) AS plays,
       count(DISTINCT t.track_id) AS track_count, coalesce(sum(duration_ms), 0)::BIGINT AS listened_ms,
       first(p.track_id ORDER BY utc_at) AS opening_track_id
FROM numbered p LEFT JOIN tracks t ON t.track_id = p.track_id GROUP BY listener_id, session_no
"""


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skip rate and actual listening time per track, inferred from the gap to the listener's next play."""
    return sessions.skip_rates(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "tracks")
    )


TRACK_SKIP_RATES_SQL = """
SELECT track_id, count(*) AS plays, count(*) FILTER (2 * gap_ms < duration_ms) AS skips, skips / count(*) AS skip_rate,
       sum(if(gap_ms < duration_ms, gap_ms, duration_ms))::BIGINT AS heard_ms, count(*) * duration_ms AS full_ms
FROM (SELECT track_id,
             (lead(epoch_us(played_at)) OVER (PARTITION BY listener_id ORDER BY played_at) - epoch_us(played_at))
                 // 1000 AS gap_ms
      FROM plays)
JOIN tracks USING (track_id) WHERE duration_ms > 0 GROUP BY track_id, duration_ms
"""


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tracks most often played directly after each track."""
    return sessions.top_next_tracks(read_table(spark, data_dir, "plays"))


TRANSITION_COUNTS_SQL = """
SELECT track_id, next_track_id, count(*) AS transitions
FROM (SELECT track_id, lead(track_id) OVER in_order AS next_track_id,
             lead(epoch_us(played_at)) OVER in_order - epoch_us(played_at) AS gap
      FROM plays WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at))
WHERE track_id <> next_track_id AND gap <= 1800000000 GROUP BY ALL
"""

NEXT_TRACK_TRANSITIONS_SQL = f"""
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id)::INT AS rank_no,
       next_track_id, transitions, transitions / sum(transitions) OVER (PARTITION BY track_id) AS transition_share
FROM ({TRANSITION_COUNTS_SQL}) QUALIFY rank_no <= 5
"""


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracks by weighted PageRank over the track transition graph."""
    return sessions.flow_rank(read_table(spark, data_dir, "plays"))
