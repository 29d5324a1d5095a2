"""Audience metrics: active listeners, cohort retention and listening streaks.

Plays are first deduplicated to one row per listener and date or month, so window partition sizes are
bounded by the number of dates or months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, local_date, local_month


def _active_days(plays: DataFrame, offset_hours: float) -> DataFrame:
    return plays.select(
        "listener_id", local_date("played_at", offset_hours).alias("played_date")
    ).distinct()


def rolling_active_listeners(
    plays: DataFrame,
    window_days: Sequence[int] = (1, 7, 28),
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Compute the exact number of active listeners in each trailing window, for every date in the history.

    A listener is counted once per date, based on their most recent active day. Active days are
    pre-aggregated by the gap to the next one before being exploded over the dates in that gap.
    """
    max_window_days = max(window_days)
    next_active_date = F.lead("played_date").over(
        Window.partitionBy("listener_id").orderBy("played_date")
    )
    gap_counts = (
        _active_days(plays, offset_hours)
        .withColumn(
            "pause",
            F.least(
                F.datediff(next_active_date, "played_date"), F.lit(max_window_days)
            ),
        )
        .groupBy("played_date", "pause")
        .count()
    )
    active_counts = (
        gap_counts.selectExpr("*", "explode(sequence(0, pause - 1)) AS age")
        .groupBy(F.date_add("played_date", "age").alias("played_date"))
        .agg(
            *(
                F.expr(f"sum(if(age < {days}, count, 0)) AS listeners_{days}d")
                for days in window_days
            )
        )
    )
    first_date, last_date = (
        local_date(agg_fn("played_at"), offset_hours) for agg_fn in (F.min, F.max)
    )
    date_spine = plays.agg(F.sequence(first_date, last_date).alias("dates")).select(
        F.explode("dates").alias("played_date")
    )
    return date_spine.join(active_counts, "played_date", "left").fillna(0)


def cohort_retention(
    plays: DataFrame, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Compute monthly retention for listener cohorts defined by the month of their first play."""
    active_months = plays.select(
        "listener_id", local_month("played_at", offset_hours).alias("month")
    ).distinct()
    cohort_counts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("listener_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_listeners"))
    )
    return cohort_counts.selectExpr(
        "cohort_month",
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS months_since",
        "max(active_listeners) OVER (PARTITION BY cohort_month) AS cohort_size",
        "active_listeners",
    ).withColumn("retention", F.expr("active_listeners / cohort_size"))


def listening_streaks(
    plays: DataFrame, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Return each listener's longest streak of consecutive active days (earliest on a tie) and their latest streak."""
    day_number = F.row_number().over(
        Window.partitionBy("listener_id").orderBy("played_date")
    )
    streaks = (
        _active_days(plays, offset_hours)
        .withColumn("streak", F.date_sub("played_date", day_number))
        .groupBy("listener_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("played_date").alias("first"),
            F.max("played_date").alias("last"),
        )
    )
    return streaks.groupBy("listener_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streak_count"),
        F.max("days").alias("longest_days"),
        F.expr("min_by(first, struct(-days, first)) AS longest_start"),
        F.max_by("days", "last").alias("latest_days"),
        F.max("last").alias("latest_end"),
    )
