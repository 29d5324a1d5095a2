"""Daily, weekly, monthly and yearly rollups of the full play history.

Plays are pre-aggregated per track before the catalog join, so a popular track contributes one join
row per group instead of one per play.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    LOCAL_UTC_OFFSET_HOURS,
    day_of_week,
    day_type,
    local_date,
    local_midnight,
)
from playtrail.functions.measures import floor_div, total, whole_minutes
from playtrail.operators.joins import follow, lookup
from playtrail.operators.ordered import running_sum, with_running_aggregates
from playtrail.plans.catalog import Catalog
from playtrail.plans.periods import Period
from playtrail.plans.report import summarize, top_tracks
from playtrail.sources.scratch import materialize

CHART_LENGTH = 50

_MINUTES_PER_SLICE = 10_000


def _with_played_date(plays: DataFrame, offset_hours: float) -> DataFrame:
    return plays.withColumn("played_date", local_date("played_at", offset_hours))


def _count_plays_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("plays"))


def daily_artist_totals(
    plays: DataFrame, catalog: Catalog, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Aggregate plays, listening time and distinct tracks by listener, local date and artist, including unknown artists."""
    per_track = catalog.describe(
        _count_plays_by(
            _with_played_date(plays, offset_hours),
            "listener_id",
            "played_date",
            "track_id",
        )
    )
    return per_track.groupBy("listener_id", "played_date", "artist_id").agg(
        F.sum("plays").alias("plays"),
        total(F.expr("plays * duration_ms")).alias("listened_ms"),
        F.count("track_id").alias("track_count"),
    )


def monthly_summaries(
    plays: DataFrame, catalog: Catalog, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Summarize each listener's months with plays, comparing each with the preceding period of equal length.

    A play counts toward its own month and can fall in the comparison period of the next two months,
    because March's comparison period extends into January.
    """
    plays_by_report_month = (
        _with_played_date(plays, offset_hours)
        .selectExpr("*", "explode(array(0, 1, 2)) AS months_ahead")
        .selectExpr(
            "*", "add_months(trunc(played_date, 'month'), months_ahead) AS month_start"
        )
        .filter("played_date >= date_sub(month_start, day(last_day(month_start)))")
    )
    per_track = plays_by_report_month.groupBy(
        "listener_id", "month_start", "track_id"
    ).agg(
        F.expr("count_if(months_ahead = 0) AS plays"),
        F.expr("count_if(months_ahead > 0) AS prev_plays"),
    )
    return summarize(catalog.describe(per_track), ["listener_id", "month_start"]).drop(
        "plays"
    )


def count_discoveries(
    plays: DataFrame,
    catalog: Catalog,
    period: Period,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Count the tracks and artists that each listener played for the first time during the period.

    ``time_share`` is the total duration played divided by the length of the period.
    """
    in_period = period.holds_instant(offset_hours=offset_hours)
    per_track = (
        plays.filter(
            F.col("played_at")
            < local_midnight(period.end + timedelta(days=1), offset_hours)
        )
        .groupBy("listener_id", "track_id")
        .agg(
            F.count_if(in_period).alias("plays"), F.bool_and(in_period).alias("is_new")
        )
    )
    per_artist = (
        catalog.describe(per_track)
        .groupBy("listener_id", "artist_id")
        .agg(
            F.expr("sum(plays) AS plays"),
            F.expr("sum(plays * duration_ms) AS ms"),
            F.expr("count(if(plays > 0, track_id, NULL)) AS tracks"),
            F.expr("count(if(is_new, track_id, NULL)) AS new_tracks"),
            F.expr("bool_and(is_new) AS is_new"),
        )
    )
    return (
        per_artist.filter("plays > 0")
        .groupBy("listener_id")
        .agg(
            F.sum("tracks").alias("track_count"),
            F.sum("new_tracks").alias("new_track_count"),
            F.count("artist_id").alias("artist_count"),
            F.expr("count(if(is_new, artist_id, NULL)) AS new_artist_count"),
            (
                total("ms") / (timedelta(days=period.days) / timedelta(milliseconds=1))
            ).alias("time_share"),
        )
    )


def year_in_review(
    plays: DataFrame, catalog: Catalog, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Return totals, busiest day, top items and percentile rank by minutes for each listener and local year."""
    keys = ["listener_id", "played_year"]
    dated_plays = _with_played_date(plays, offset_hours).withColumn(
        "played_year", F.year("played_date")
    )
    activity = (
        _count_plays_by(dated_plays, *keys, "played_date")
        .groupBy(*keys)
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("active_days"),
            F.expr("min(struct(-plays, played_date)).played_date AS busiest_date"),
        )
    )
    yearly_stats = materialize(
        activity.join(
            _top_items_per_group(
                catalog.describe(_count_plays_by(dated_plays, *keys, "track_id")), keys
            ),
            keys,
        )
    )
    return lookup(
        yearly_stats,
        _minutes_percentile_ranks(yearly_stats),
        ["played_year", "minutes_listened"],
    ).select(
        *keys,
        "plays",
        "active_days",
        "minutes_listened",
        "share_below",
        "busiest_date",
        "top_track_id",
        "top_album_id",
        "top_artist_id",
    )


def _top_items_per_group(per_track: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's minutes listened and its most played track, album and artist with a non-null name."""
    entities = ("track", "album", "artist")
    stack_args = ", ".join(
        f"'{entity}', if({entity}_name IS NULL, NULL, {entity}_id)"
        for entity in entities
    )
    per_entity = (
        per_track.selectExpr(
            *keys,
            "plays",
            "duration_ms",
            f"stack({len(entities)}, {stack_args}) AS (kind, entry_id)",
        )
        .groupBy(*keys, "kind", "entry_id")
        .agg(F.expr("sum(plays) AS plays"), F.expr("sum(plays * duration_ms) AS ms"))
    )
    top_id_exprs = (
        F.expr(
            f"min(if(kind = '{entity}' AND entry_id IS NOT NULL, struct(-plays, entry_id), NULL)).entry_id"
        )
        for entity in entities
    )
    return per_entity.groupBy(*keys).agg(
        whole_minutes(total(F.expr("if(kind = 'track', ms, 0)"))).alias(
            "minutes_listened"
        ),
        *(
            top_id.alias(f"top_{entity}_id")
            for entity, top_id in zip(entities, top_id_exprs)
        ),
    )


def _minutes_percentile_ranks(yearly_stats: DataFrame) -> DataFrame:
    """For each year and ``minutes_listened`` value, return the share of that year's listeners with fewer minutes."""
    histogram = yearly_stats.groupBy("played_year", "minutes_listened").count()
    cumulative_counts = with_running_aggregates(
        histogram,
        ["played_year"],
        ["minutes_listened"],
        floor_div(F.col("minutes_listened"), _MINUTES_PER_SLICE),
        include_current=False,
        below=running_sum(F.col("count")),
    )
    listener_counts = histogram.groupBy("played_year").agg(
        F.sum("count").alias("listeners")
    )
    return lookup(cumulative_counts, listener_counts, ["played_year"]).selectExpr(
        "played_year", "minutes_listened", "below / listeners AS share_below"
    )


def weekly_chart(
    plays: DataFrame,
    tracks: DataFrame,
    length: int = CHART_LENGTH,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Rank each week's most played tracks, with the previous week's rank and cumulative weeks on the chart.

    Weeks start on Sunday. Distinct listeners are counted in a second pass, for the few charted tracks only.
    """
    chart_keys = ["week_start", "track_id"]
    weekly_plays = _with_played_date(plays, offset_hours).withColumn(
        "week_start", F.date_sub("played_date", day_of_week("played_date"))
    )
    chart = materialize(
        top_tracks(
            follow(_count_plays_by(weekly_plays, *chart_keys), tracks, "track_id"),
            ["week_start"],
            length,
        )
    )
    listener_counts = (
        lookup(weekly_plays, chart, chart_keys, "left_semi")
        .groupBy(*chart_keys)
        .agg(F.count_distinct("listener_id").alias("listener_count"))
    )
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    charted_last_week = F.lag("week_start").over(track_window) == F.date_sub(
        "week_start", 7
    )
    return chart.join(listener_counts, chart_keys).select(
        *chart.columns,
        "listener_count",
        F.when(charted_last_week, F.lag("rank_no").over(track_window)).alias(
            "prev_rank_no"
        ),
        F.count("*").over(track_window).alias("weeks_on_chart"),
    )


def listening_cube(
    plays: DataFrame,
    tracks: DataFrame,
    albums: DataFrame,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Aggregate each month's listening by day type, album type and release decade, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for day type, 2 for album type, 1 for decade.
    Rows are pre-aggregated to one per listener and cell before the grouping sets expand them.
    """
    dimensions = ["played_daytype", "album_type", "release_decade"]
    per_track = _count_plays_by(
        _with_played_date(plays, offset_hours),
        F.trunc("played_date", "month").alias("month_start"),
        day_type("played_date").alias("played_daytype"),
        "listener_id",
        "track_id",
    )
    track_attributes = follow(tracks, albums, "album_id").selectExpr(
        "track_id",
        "duration_ms",
        "album_type",
        "int(floor(year(album_release_date), -1)) AS release_decade",
    )
    per_listener = (
        lookup(per_track, track_attributes, ["track_id"])
        .groupBy("month_start", "listener_id", *dimensions)
        .agg(F.expr("sum(plays) AS plays"), F.expr("sum(plays * duration_ms) AS ms"))
    )
    subsets = [
        [name for bit, name in enumerate(dimensions) if mask >> bit & 1]
        for mask in range(8)
    ]
    cube = per_listener.groupingSets(
        [["month_start", *subset] for subset in subsets], "month_start", *dimensions
    ).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("plays"),
        F.count_distinct("listener_id").alias("listener_count"),
        whole_minutes(total("ms")).alias("minutes_listened"),
    )
    return cube.select(
        "month_start",
        "rolled_up",
        *dimensions,
        "plays",
        "listener_count",
        "minutes_listened",
    )
