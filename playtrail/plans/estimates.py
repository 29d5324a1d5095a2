"""Approximate metrics from bounded-size sketches, where exact results would require rescanning the full history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, local_date, local_month
from playtrail.operators.ranges import with_covering_blocks, with_enclosing_blocks
from playtrail.plans.catalog import Catalog
from playtrail.plans.cursors import PLAY_KEY
from playtrail.sources.scratch import materialize

# A sketch has 2**14 registers: at most 16 KiB, with a standard error of 0.8%.
SKETCH_PRECISION = 14

_SKETCH_COLUMNS = {
    "listeners": "listener_id",
    "tracks": "track_id",
    "artists": "artist_id",
}
_MAX_BLOCK_LEVEL = 7
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def daily_sketches(
    plays: DataFrame, catalog: Catalog, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Compute the play count and HyperLogLog sketches of listeners, tracks and artists per local date."""
    # Ids are hashed first because a sketch would ignore an empty string.
    sketch_aggs = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
        ).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    by_date = catalog.describe(plays).groupBy(
        local_date("played_at", offset_hours).alias("played_date")
    )
    return by_date.agg(F.count("*").alias("plays"), *sketch_aggs)


def estimate_distinct_counts(date_ranges: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute exact play counts and approximate distinct counts for each valid ``start_date, end_date`` range.

    Daily sketches are pre-merged into power-of-two blocks of days, so each range needs only a few unions.
    """
    range_cols = ["start_date", "end_date"]
    valid_ranges = (
        date_ranges.filter("start_date <= end_date").select(*range_cols).distinct()
    )
    blocks = (
        with_enclosing_blocks(sketches, "unix_date(played_date)", _MAX_BLOCK_LEVEL)
        .groupBy("level", "block")
        .agg(
            F.sum("plays").alias("plays"),
            *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
        )
    )
    estimates = (
        with_covering_blocks(
            valid_ranges,
            "unix_date(start_date)",
            "unix_date(end_date)",
            _MAX_BLOCK_LEVEL,
        )
        .join(blocks, ["level", "block"])
        .groupBy(*range_cols)
        .agg(
            F.sum("plays").alias("plays"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in _SKETCH_COLUMNS
            ),
        )
    )
    return valid_ranges.join(estimates, range_cols, "left").fillna(0)


def heavy_hitter_tracks(
    plays: DataFrame,
    min_share: float = 0.001,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Find the tracks with at least ``min_share`` of a month's plays, without counting every track.

    The first pass builds a fixed-size count-min sketch per month. A track can only be a heavy hitter if
    both of its counters reach the threshold, and the second pass counts only those few candidates.
    """
    sketch_width = math.ceil(16 / min_share)
    hashed_plays = plays.filter("track_id IS NOT NULL").select(
        local_month("played_at", offset_hours).alias("month_start"),
        "track_id",
        *(
            F.pmod(F.xxhash64(F.lit(sketch_row), "track_id"), sketch_width).alias(
                f"counter_{sketch_row}"
            )
            for sketch_row in (0, 1)
        ),
    )
    sketch_entries = hashed_plays.selectExpr(
        "month_start", "stack(2, 0, counter_0, 1, counter_1) AS (row, counter)"
    )
    is_heavy = F.expr("count / month_plays") >= min_share
    heavy_counters = materialize(
        sketch_entries.groupBy("month_start", "row", "counter")
        .count()
        .withColumn(
            "month_plays", F.sum("count").over(Window.partitionBy("month_start", "row"))
        )
        .filter(is_heavy)
    )
    # Safe to broadcast: each sketch row has at most 1 / min_share heavy counters per month, regardless of input size.
    for sketch_row in (0, 1):
        row_counters = (
            heavy_counters.filter(f"row = {sketch_row}")
            .drop("row", "count")
            .withColumnRenamed("counter", f"counter_{sketch_row}")
        )
        hashed_plays = hashed_plays.drop("month_plays").join(
            F.broadcast(row_counters), ["month_start", f"counter_{sketch_row}"]
        )
    track_counts = (
        hashed_plays.groupBy("month_start", "track_id", "month_plays")
        .count()
        .filter(is_heavy)
    )
    return track_counts.selectExpr(
        "month_start", "track_id", "count AS approx_plays", "month_plays"
    )


def feed_delay_quantiles(items: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate, per UTC fetch date, quantiles of the delay in seconds between a play and the first page containing it.

    The rank error of each quantile is at most ``1 / accuracy`` of the day's plays.
    """
    first_fetches = items.groupBy(*PLAY_KEY).agg(
        F.min_by("fetched_at", "page_id").alias("fetched_at")
    )
    delay_seconds = F.expr("(unix_micros(fetched_at) - unix_micros(played_at)) / 1e6")
    daily_stats = first_fetches.groupBy(
        local_date("fetched_at", 0).alias("fetched_date")
    ).agg(
        F.count("*").alias("plays"),
        F.percentile_approx(
            delay_seconds, list(_DELAY_QUANTILES.values()), accuracy
        ).alias("values"),
    )
    quantile_cols = (
        F.get("values", index).alias(name)
        for index, name in enumerate(_DELAY_QUANTILES)
    )
    return daily_stats.select("fetched_date", "plays", *quantile_cols)
