"""Check whether the feed is polled often enough. A response holds one page, and plays that overflow it are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    ONE_DAY,
    epoch_hour,
    time_bucket,
    to_utc_timestamp_ntz,
)
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import (
    running_max,
    running_sum,
    with_quantile_slices,
    with_running_aggregates,
)
from playtrail.plans.cursors import PLAY_KEY, latest_play_times
from playtrail.plans.feed import Feed
from playtrail.schemas import PER_LISTENER
from playtrail.session import scale_tasks_for
from playtrail.sources.scratch import materialize

# Maximum number of items in one feed response.
PAGE_SIZE = 50


def shortest_overflow_intervals(
    plays: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the duration and start of each listener's shortest interval with more than ``page_size`` plays.

    Polling at shorter intervals would never have lost a play. Listeners with at most ``page_size``
    plays are omitted.
    """
    numbered_plays = with_running_aggregates(
        plays.select("listener_id", "played_at"),
        PER_LISTENER,
        ["played_at"],
        time_bucket("played_at", ONE_DAY),
        play_no=running_sum(F.lit(1)),
    )
    intervals = (
        numbered_plays.selectExpr(
            "listener_id",
            "played_at",
            f"explode(array(play_no, play_no - {page_size})) AS stretch",
        )
        .groupBy("listener_id", "stretch")
        .agg(F.min("played_at").alias("first"), F.max("played_at").alias("last"))
        .filter("first < last")
        .withColumn("seconds", F.expr("(unix_micros(last) - unix_micros(first)) / 1e6"))
    )
    shortest_intervals = intervals.groupBy("listener_id").agg(
        F.min("seconds").alias("overflow_seconds"),
        to_utc_timestamp_ntz(F.min_by("first", F.struct("seconds", "first"))).alias(
            "overflow_started_at"
        ),
    )
    with scale_tasks_for(plays):
        return materialize(shortest_intervals)


def find_coverage_gaps(
    feed: Feed, plays: DataFrame, exports: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return full pages whose oldest item (``gap_end``) is later than the listener's previous play (``gap_start``).

    The previous play is the latest one in ``plays`` or in an earlier page. ``lost_plays`` counts the distinct
    exported timestamps strictly inside the gap that appear in no page, and is null for listeners without an export.
    """
    page_stats = feed.items.groupBy("page_id", "listener_id").agg(
        F.count("*").alias("size"),
        F.min("played_at").alias("gap_end"),
        F.max("played_at").alias("newest"),
    )
    page_watermarks = with_running_aggregates(
        with_quantile_slices(page_stats, "page_id", "page_range"),
        PER_LISTENER,
        ["page_id"],
        F.col("page_range"),
        include_current=False,
        last_delivered=running_max(F.col("newest")),
    )
    full_pages = lookup(
        page_watermarks.filter(F.col("size") >= page_size),
        latest_play_times(plays),
        PER_LISTENER,
    )
    gap_bounds = full_pages.selectExpr(
        "page_id",
        "listener_id",
        "greatest(last_played_at, last_delivered) gap_start",
        "gap_end",
    )
    gaps = materialize(gap_bounds.filter("gap_end > gap_start"))

    # Lost plays are the difference between the running counts at a gap's end and start. On timestamp ties,
    # ends sort first and starts last, which makes both bounds exclusive.
    undelivered = (
        exports.select(*PLAY_KEY)
        .subtract(feed.items.select(*PLAY_KEY))
        .withColumn("turn", F.lit(0))
    )
    boundary_events = gaps.selectExpr(
        "listener_id",
        "stack(2, gap_end, -1, gap_start, 1) AS (played_at, turn)",
        "page_id",
    )
    running_counts = with_running_aggregates(
        boundary_events.unionByName(undelivered, allowMissingColumns=True),
        PER_LISTENER,
        ["played_at", "turn"],
        epoch_hour("played_at"),
        unseen=running_sum(F.expr("int(turn = 0)")),
    )
    losses = (
        running_counts.filter("turn != 0")
        .groupBy("page_id", "listener_id")
        .agg(F.expr("sum(-turn * unseen) lost_plays"))
    )
    known_losses = lookup(
        losses, exports.select("listener_id").distinct(), PER_LISTENER, "left_semi"
    )
    utc_gaps = gaps.withColumns(
        {name: to_utc_timestamp_ntz(name) for name in ("gap_start", "gap_end")}
    )
    return lookup(utc_gaps, known_losses, ["page_id", "listener_id"])
