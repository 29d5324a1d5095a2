"""Multi-period reports: requested date ranges and weekly, monthly and yearly rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import requested, rollups
from playtrail.plans.periods import Period, validate_requests
from playtrail.queries.common import PERIOD, read_catalog
from playtrail.queries.sql import FACT_SQL, IN_PERIOD_SQL, LOCAL_PLAYS_SQL, MEASURES_SQL
from playtrail.sources.warehouse import read_table

_RESOLVED_SQL = """
resolved AS (
    SELECT *, (period_end - period_start + 1)::INT AS period_days, period_start - period_days AS prev_start,
           period_start - 1 AS prev_end
    FROM (SELECT request_id, listener_id, coalesce(start_date, date_trunc('month', requested_on)::DATE) AS period_start,
                 coalesce(end_date, requested_on) AS period_end
          FROM report_requests WHERE start_date <= end_date OR coalesce(start_date, end_date) IS NULL))"""


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's current and previous period, validated against the listener's selectable date range."""
    return validate_requests(
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "plays"),
    )


PERIOD_BOUNDS_SQL = f"""
WITH {LOCAL_PLAYS_SQL}, {_RESOLVED_SQL}
SELECT request_id, listener_id, first_play_date,
       CASE WHEN start_date > end_date THEN 'reversed' WHEN period_start IS NULL THEN 'incomplete'
            WHEN first_play_date IS NULL OR first_play_date > period_start OR period_end > requested_on
                 THEN 'out_of_range'
            ELSE 'ok' END AS status,
       period_start, period_end, period_days, prev_start, prev_end
FROM report_requests LEFT JOIN resolved USING (request_id, listener_id)
LEFT JOIN (SELECT listener_id, min(played_date) AS first_play_date FROM local_plays GROUP BY ALL) USING (listener_id)
"""


def requested_period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary for each report request, compared with that request's previous period."""
    requests = read_table(spark, data_dir, "report_requests")
    plays = read_table(spark, data_dir, "plays")
    return requested.requested_summaries(requests, plays, read_catalog(spark, data_dir))


REQUESTED_PERIOD_SUMMARIES_SQL = f"""
WITH {FACT_SQL}, {_RESOLVED_SQL}
SELECT request_id, listener_id, {MEASURES_SQL}
FROM (SELECT *, played_at::DATE >= period_start AS is_current
      FROM resolved JOIN fact USING (listener_id) WHERE played_at::DATE BETWEEN prev_start AND period_end)
GROUP BY request_id, listener_id HAVING bool_or(is_current)
"""


def requested_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tracks and artists for each report request."""
    requests = read_table(spark, data_dir, "report_requests")
    plays = read_table(spark, data_dir, "plays")
    return requested.requested_top_lists(requests, plays, read_catalog(spark, data_dir))


REQUESTED_TOP_LISTS_SQL = f"""
WITH {FACT_SQL}, {_RESOLVED_SQL},
heard AS (FROM resolved JOIN fact USING (listener_id) WHERE played_at::DATE BETWEEN period_start AND period_end)
SELECT request_id, list_name,
       row_number() OVER (PARTITION BY request_id, list_name ORDER BY count(*) DESC, entry_id)::INT AS rank_no,
       entry_id, entry_name, count(*) AS plays
FROM (SELECT request_id, 'track' AS list_name, track_id AS entry_id, track_name AS entry_name FROM heard
      UNION ALL SELECT request_id, 'artist', artist_id, artist_name FROM heard)
WHERE entry_name IS NOT NULL GROUP BY request_id, list_name, entry_id, entry_name QUALIFY rank_no <= 5
"""


def monthly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary per listener and calendar month, compared with the preceding period of equal length."""
    return rollups.monthly_summaries(
        read_table(spark, data_dir, "plays"), read_catalog(spark, data_dir)
    )


MONTHLY_SUMMARIES_SQL = f"""
WITH {FACT_SQL}
SELECT listener_id, month_start, {MEASURES_SQL}
FROM (SELECT *, played_at::DATE >= month_start AS is_current
      FROM (SELECT DISTINCT listener_id, date_trunc('month', played_at)::DATE AS month_start FROM fact)
      JOIN fact USING (listener_id)
      WHERE played_at::DATE BETWEEN month_start - day(last_day(month_start))::INT AND last_day(month_start))
GROUP BY listener_id, month_start
"""


def new_tracks_in_period(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each listener's new track and artist counts and the fraction of the period spent listening."""
    return rollups.count_discoveries(
        read_table(spark, data_dir, "plays"), read_catalog(spark, data_dir), period
    )


NEW_TRACKS_IN_PERIOD_SQL = f"""
WITH {FACT_SQL}
SELECT listener_id, count(DISTINCT track_id) AS track_count,
       count(DISTINCT track_id) FILTER (track_since >= TIMESTAMP '2024-03-01') AS new_track_count,
       count(DISTINCT artist_id) AS artist_count,
       count(DISTINCT artist_id) FILTER (artist_since >= TIMESTAMP '2024-03-01') AS new_artist_count,
       coalesce(sum(duration_ms), 0) / (15 * 86400000) AS time_share
FROM (SELECT *, min(played_at) OVER (PARTITION BY listener_id, track_id) AS track_since,
             min(played_at) OVER (PARTITION BY listener_id, artist_id) AS artist_since FROM fact)
WHERE {IN_PERIOD_SQL} GROUP BY listener_id
"""


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's yearly minutes, percentile rank, busiest day and top track, album and artist."""
    return rollups.year_in_review(
        read_table(spark, data_dir, "plays"), read_catalog(spark, data_dir)
    )


def _most_played_sql(column: str, alias: str, condition: str = "true") -> str:
    return f"""LEFT JOIN (
    SELECT listener_id, played_year, {column} AS {alias} FROM dated WHERE {condition}
    GROUP BY listener_id, played_year, {column}
    QUALIFY row_number() OVER (PARTITION BY listener_id, played_year ORDER BY count(*) DESC, {column}) = 1
) USING (listener_id, played_year)"""


YEAR_IN_REVIEW_SQL = f"""
WITH {FACT_SQL}, dated AS (SELECT *, year(played_at)::INT AS played_year, played_at::DATE AS played_date FROM fact)
SELECT listener_id, played_year, plays, active_days, minutes_listened,
       (rank() OVER (PARTITION BY played_year ORDER BY minutes_listened) - 1)
           / count(*) OVER (PARTITION BY played_year) AS share_below,
       busiest_date, top_track_id, top_album_id, top_artist_id
FROM (SELECT listener_id, played_year, count(*) AS plays, count(DISTINCT played_date) AS active_days,
             round_even(coalesce(sum(duration_ms), 0) / 60000, 0)::BIGINT AS minutes_listened
      FROM dated GROUP BY listener_id, played_year)
{_most_played_sql("played_date", "busiest_date")}
{_most_played_sql("track_id", "top_track_id", "track_name IS NOT NULL")}
{_most_played_sql("album_id", "top_album_id", "album_name IS NOT NULL")}
{_most_played_sql("artist_id", "top_artist_id", "artist_name IS NOT NULL")}
"""


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 50 tracks across all listeners, with the previous week's rank and weeks on the chart."""
    return rollups.weekly_chart(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "tracks")
    )


WEEKLY_TRACK_CHART_SQL = f"""
WITH {FACT_SQL},
chart AS (
    SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id)::INT AS rank_no,
           track_id, track_name, plays, listener_count
    FROM (SELECT played_at::DATE - played_dayofweek AS week_start, track_id, track_name, count(*) AS plays,
                 count(DISTINCT listener_id) AS listener_count
          FROM fact WHERE track_name IS NOT NULL GROUP BY ALL)
    QUALIFY rank_no <= 50)
SELECT c.*, p.rank_no AS prev_rank_no,
       row_number() OVER (PARTITION BY c.track_id ORDER BY c.week_start) AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.track_id = c.track_id AND p.week_start = c.week_start - 7
"""


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly listening by day type, album type and release decade, including all subtotals."""
    return rollups.listening_cube(
        *(read_table(spark, data_dir, name) for name in ("plays", "tracks", "albums"))
    )


LISTENING_CUBE_SQL = f"""
WITH {FACT_SQL}
SELECT month_start, grouping(played_daytype, album_type, release_decade)::INT AS rolled_up,
       played_daytype, album_type, release_decade, count(*) AS plays, count(DISTINCT listener_id) AS listener_count,
       round_even(coalesce(sum(duration_ms), 0) / 60000, 0)::BIGINT AS minutes_listened
FROM (SELECT *, date_trunc('month', played_at)::DATE AS month_start,
             (floor(year(album_release_date) / 10) * 10)::INT AS release_decade FROM fact)
GROUP BY month_start, CUBE (played_daytype, album_type, release_decade)
"""
