"""Single-period report queries: end-to-end jobs and individual report sections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtrail.functions.clock import calendar_columns, to_local_timestamp, local_today
from playtrail.jobs.full_run import run_pipeline
from playtrail.jobs.refresh import refresh_fact
from playtrail.jobs.report import read_overview, write_report
from playtrail.operators.joins import follow
from playtrail.plans import report
from playtrail.plans.cursors import CursorRule
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.plans.periods import Period
from playtrail.queries.common import (
    NOW,
    PERIOD,
    land_feed,
    read_catalog,
    create_temp_warehouse,
)
from playtrail.queries.sql import (
    FACT_SQL,
    FEED_ITEMS_SQL,
    IN_BOTH_PERIODS_SQL,
    IN_PERIOD_SQL,
    INGESTED_SQL,
    MEASURES_SQL,
    fact_sql,
)
from playtrail.schemas import SINGLE_ACCOUNT, PER_LISTENER
from playtrail.sources.warehouse import read_table


def _track_play_totals(
    spark: SparkSession, data_dir: str, period: Period, by: Sequence[str]
) -> DataFrame:
    play_counts = report.count_plays(read_table(spark, data_dir, "plays"), period, by)
    return follow(play_counts, read_table(spark, data_dir, "tracks"), "track_id")


def _enriched_play_counts(
    spark: SparkSession, data_dir: str, period: Period, by: Sequence[str]
) -> DataFrame:
    return read_catalog(spark, data_dir).describe(
        report.count_plays(read_table(spark, data_dir, "plays"), period, by)
    )


def _local_plays(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    plays = read_table(spark, data_dir, "plays").filter(period.holds_instant())
    return plays.withColumn("played_at", to_local_timestamp("played_at"))


def _ranked_sql(
    entity: str, by: str = "listener_id", rows: str = f"fact WHERE {IN_PERIOD_SQL}"
) -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY plays DESC, {entity}_id)::INT AS rank_no
    FROM (SELECT {by}, {entity}_id, {entity}_name, count(*) AS plays
          FROM {rows} AND {entity}_name IS NOT NULL GROUP BY ALL))"""


_ALL_LISTENERS = "'all listeners'"
_BOTH_PERIODS_SQL = (
    f"(SELECT *, {IN_PERIOD_SQL} AS is_current FROM fact WHERE {IN_BOTH_PERIODS_SQL})"
)
_TOP_TRACK_SQL = "t.track_id AS top_track_id, t.track_name AS top_track_name, t.plays AS top_track_plays"


def period_report(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Build the fact table, write each listener's report and return the summaries with each listener's top track."""
    warehouse = create_temp_warehouse(spark, data_dir, *LOAD_ORDER)
    refresh_fact(warehouse)
    write_report(warehouse, start=period.start, end=period.end)
    return read_overview(warehouse).select(
        "listener_id",
        *report.SUMMARY_COLUMNS,
        "top_track_id",
        "top_track_name",
        "top_track_plays",
    )


PERIOD_REPORT_SQL = f"""
WITH {FACT_SQL}
SELECT s.*, {_TOP_TRACK_SQL}
FROM (SELECT listener_id, {MEASURES_SQL} FROM {_BOTH_PERIODS_SQL} GROUP BY listener_id HAVING bool_or(is_current)) s
LEFT JOIN {_ranked_sql("track")} t ON t.listener_id = s.listener_id AND rank_no = 1
"""


def ingest_refresh_report(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the ingest, fact refresh and current month's report in order and return each listener's key metrics."""
    warehouse = create_temp_warehouse(spark, data_dir, *LOAD_ORDER)
    run_pipeline(warehouse, land_feed(spark, data_dir), now=now)
    return read_overview(warehouse).select(
        "listener_id",
        "plays",
        "minutes_listened",
        "prev_minutes_listened",
        "track_count",
        "artist_count",
        "top_track_id",
        "top_track_name",
        "top_track_plays",
    )


INGEST_REFRESH_REPORT_SQL = f"""
WITH {INGESTED_SQL}, {fact_sql("loaded_")},
marked AS (
    SELECT *, played_at >= TIMESTAMP '2024-03-01' AS is_current FROM loaded_fact
    WHERE played_at::DATE BETWEEN DATE '2024-01-30' AND DATE '2024-03-31')
SELECT s.listener_id, s.plays, minutes_listened, prev_minutes_listened, track_count, artist_count, {_TOP_TRACK_SQL}
FROM (SELECT listener_id, count(*) FILTER (is_current) AS plays, {MEASURES_SQL}
      FROM marked GROUP BY listener_id HAVING bool_or(is_current)) s
LEFT JOIN {_ranked_sql("track", rows="marked WHERE is_current")} t ON t.listener_id = s.listener_id AND rank_no = 1
"""


def single_account_report(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Load the full feed as a single account, without a listener column, and report on the last seven days."""
    warehouse = create_temp_warehouse(spark, data_dir)
    today = local_today(now=now)
    pages = read_table(spark, data_dir, "feed_pages")
    full_load_policy = CursorRule(lookback=None)
    run_pipeline(
        warehouse,
        pages,
        now=now,
        start=today - timedelta(days=6),
        end=today,
        rule=full_load_policy,
        by=SINGLE_ACCOUNT,
    )
    return read_overview(warehouse).select(
        *report.SUMMARY_COLUMNS, "top_track_id", "top_track_name", "top_track_plays"
    )


SINGLE_ACCOUNT_REPORT_SQL = f"""
WITH {FEED_ITEMS_SQL},
marked AS (
    SELECT t.track_id, newest.track_name, t.duration_ms, b.artist_id,
           (p.played_at + INTERVAL 7 HOUR)::DATE AS played_date, played_date >= DATE '2024-03-25' AS is_current
    FROM (SELECT DISTINCT ON (played_at) * FROM items ORDER BY seq) p
    JOIN (SELECT DISTINCT ON (track_id) * FROM items ORDER BY seq) t ON t.track_id = p.track_id
    JOIN (SELECT DISTINCT ON (track_id) * FROM items ORDER BY seq DESC) newest ON newest.track_id = p.track_id
    JOIN (SELECT DISTINCT ON (album_id) * FROM items ORDER BY seq) b ON b.album_id = t.album_id
    WHERE played_date BETWEEN DATE '2024-03-18' AND DATE '2024-03-31')
SELECT s.*, {_TOP_TRACK_SQL}
FROM (SELECT {MEASURES_SQL} FROM marked HAVING bool_or(is_current)) s
LEFT JOIN {_ranked_sql("track", _ALL_LISTENERS, "marked WHERE is_current")} t ON rank_no = 1
"""


def period_history(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each listener's enriched plays for the current and previous periods, numbered newest first."""
    numbered_plays = report.play_history(
        _local_plays(spark, data_dir, period.with_previous), period
    )
    return (
        read_catalog(spark, data_dir)
        .describe(numbered_plays)
        .withColumns(calendar_columns("played_at"))
    )


PERIOD_HISTORY_SQL = f"""
WITH {FACT_SQL}
SELECT listener_id, if(is_current, 'current', 'previous') AS period_name,
       row_number() OVER (PARTITION BY listener_id, is_current ORDER BY played_at DESC) AS row_no,
       * EXCLUDE (listener_id, is_current)
FROM {_BOTH_PERIODS_SQL} QUALIFY bool_or(is_current) OVER (PARTITION BY listener_id)
"""


def period_summary(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return minutes, track and artist totals across all listeners, with period-over-period changes and labels."""
    plays = read_table(spark, data_dir, "plays")
    catalog = read_catalog(spark, data_dir)
    totals = report.track_totals_from_plays(plays, catalog, period, SINGLE_ACCOUNT)
    return report.with_change_labels(report.summarize(totals, SINGLE_ACCOUNT)).drop(
        "plays"
    )


def _label_sql(measure: str) -> str:
    change_per_mille = f"round_even(({measure} - prev_{measure}) * 1000 / nullif(prev_{measure}, 0), 0)"
    return f"printf('%.1f%%', coalesce({change_per_mille}, 0)::BIGINT / 10)"


PERIOD_SUMMARY_SQL = f"""
WITH {FACT_SQL}
SELECT *, {_label_sql("minutes_listened")} AS minutes_label, {_label_sql("track_count")} AS track_label,
       {_label_sql("artist_count")} AS artist_label
FROM (SELECT {MEASURES_SQL} FROM {_BOTH_PERIODS_SQL} HAVING bool_or(is_current))
"""


def track_play_counts(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return play counts per listener and track for the period."""
    return report.track_counts(
        _track_play_totals(spark, data_dir, period, PER_LISTENER)
    )


TRACK_PLAY_COUNTS_SQL = f"WITH {FACT_SQL} SELECT listener_id, track_id, track_name, plays FROM {_ranked_sql('track')}"


def artist_play_counts(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each artist's play count and rank for the period across all listeners."""
    return report.artist_ranking(
        _enriched_play_counts(spark, data_dir, period, SINGLE_ACCOUNT)
    )


ARTIST_PLAY_COUNTS_SQL = f"""
WITH {FACT_SQL}
SELECT artist_id, artist_name, plays, rank_no::BIGINT AS rank_no FROM {_ranked_sql("artist", _ALL_LISTENERS)}
"""


def top_five_tracks(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return the five most played tracks in the period across all listeners."""
    return report.top_tracks(
        _track_play_totals(spark, data_dir, period, SINGLE_ACCOUNT), SINGLE_ACCOUNT
    )


TOP_FIVE_TRACKS_SQL = f"""
WITH {FACT_SQL}
SELECT rank_no, track_id, track_name, plays FROM {_ranked_sql("track", _ALL_LISTENERS)} WHERE rank_no <= 5
"""


def top_five_artists(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return the five most played artists in the period across all listeners."""
    return report.top_artists(
        _enriched_play_counts(spark, data_dir, period, SINGLE_ACCOUNT), SINGLE_ACCOUNT
    )


TOP_FIVE_ARTISTS_SQL = f"""
WITH {FACT_SQL}
SELECT rank_no, artist_id, artist_name, plays FROM {_ranked_sql("artist", _ALL_LISTENERS)} WHERE rank_no <= 5
"""


def top_five_tracks_by_listener(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each listener's five most played tracks in the period."""
    return report.top_tracks(_track_play_totals(spark, data_dir, period, PER_LISTENER))


TOP_FIVE_TRACKS_BY_LISTENER_SQL = f"""
WITH {FACT_SQL}
SELECT listener_id, rank_no, track_id, track_name, plays FROM {_ranked_sql("track")} WHERE rank_no <= 5
"""


def top_five_artists_by_listener(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each listener's five most played artists in the period."""
    return report.top_artists(
        _enriched_play_counts(spark, data_dir, period, PER_LISTENER)
    )


TOP_FIVE_ARTISTS_BY_LISTENER_SQL = f"""
WITH {FACT_SQL}
SELECT listener_id, rank_no, artist_id, artist_name, plays FROM {_ranked_sql("artist")} WHERE rank_no <= 5
"""


def top_artists_tied(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each listener's most played artist in the period, including ties."""
    return report.leading_artists(
        _enriched_play_counts(spark, data_dir, period, PER_LISTENER)
    )


TOP_ARTISTS_TIED_SQL = f"""
WITH {FACT_SQL}
SELECT listener_id, artist_id, artist_name, plays FROM {_ranked_sql("artist")}
QUALIFY plays = max(plays) OVER (PARTITION BY listener_id)
"""


def activity_heatmap(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each listener's play counts for the period by local day of week and hour."""
    return report.heatmap(
        _local_plays(spark, data_dir, period).withColumns(calendar_columns("played_at"))
    )


ACTIVITY_HEATMAP_SQL = f"""
WITH {FACT_SQL}
SELECT listener_id, played_dayofweek, played_hour, count(*) AS plays FROM fact WHERE {IN_PERIOD_SQL} GROUP BY ALL
"""
