"""Process report requests in batch, each with its own listener and date range.

A listener's period boundaries split their timeline into *segments*, so every period is a contiguous range
of segments. Plays are aggregated once per segment and never joined directly to periods. Results are computed
from aligned blocks of segments, so the cost scales with plays plus periods rather than their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, local_date
from playtrail.functions.measures import total, whole_minutes
from playtrail.operators.codes import Codes
from playtrail.operators.joins import lookup, with_shuffle_hint
from playtrail.operators.ranges import (
    top_k_per_range,
    with_covering_blocks,
    with_enclosing_blocks,
)
from playtrail.plans.catalog import Catalog
from playtrail.plans.periods import resolve_requests
from playtrail.plans.report import (
    SUMMARY_COLUMNS,
    TOP_LIST_LENGTH,
    with_relative_changes,
)
from playtrail.session import scale_tasks_for
from playtrail.sources.scratch import ScratchDir, materialize

_PERIOD_KEY = ["listener_id", "period_start", "period_end"]
_BLOCK_KEY = ["listener_id", "level", "block"]
_SEGMENT_KEY = ["listener_id", "top_level", "segment"]
_MAX_BLOCK_LEVEL = 5
# The range join matches each play only against segments that overlap its bucket of 2**4 days.
_SEGMENT_GROUP_LEVEL = 4


def requested_summaries(
    requests: DataFrame,
    plays: DataFrame,
    catalog: Catalog,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Compute the summary for every request with at least one play in its period.

    A track played in a segment adds to the distinct count only for periods that start after the last
    earlier segment containing it. Those starts form a range, so the increment is applied to the blocks
    covering that range. Each period then sums the running totals, as of its end, of the blocks that
    contain its start.
    """
    resolved = resolve_requests(requests)
    stack_expr = "stack(2, true, period_start, period_end, false, prev_start, period_start - 1) AS (is_current, first, last)"
    segment_ranges, segment_counts = _count_by_segment(
        resolved.selectExpr(*_PERIOD_KEY, stack_expr), plays, offset_hours
    )

    grouped_entries = _explode_list_entries(segment_counts, catalog).groupBy(
        *_SEGMENT_KEY, "list_name", "entry_id"
    )
    entry_window = Window.partitionBy("listener_id", "list_name", "entry_id").orderBy(
        "segment"
    )
    measure_cols = ["plays", "ms", "tracks", "artists"]
    increments = (
        grouped_entries.agg(
            F.sum("count").alias("count"),
            F.sum(F.expr("count * duration_ms")).alias("length"),
        )
        .withColumn("since", F.lag("segment", default=-1).over(entry_window) + 1)
        .selectExpr(
            "*",
            "bigint(list_name = 'track') AS is_track",
            "bigint(entry_id IS NOT NULL) AS is_stored",
        )
        .selectExpr(
            *_SEGMENT_KEY,
            f"""stack(2, 0, is_track * count, is_track * length, 0L, 0L,
                         since, 0L, 0L, is_stored * is_track, is_stored * (1 - is_track))
                AS (since, {', '.join(measure_cols)})""",
        )
        .groupBy(*_SEGMENT_KEY, "since")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    block_increments = with_covering_blocks(
        increments, "since", "segment", "top_level"
    ).groupBy(*_BLOCK_KEY, "segment")
    block_queries = with_enclosing_blocks(
        segment_ranges, "first", "top_level"
    ).withColumnRenamed("last", "segment")
    cumulative_window = Window.partitionBy(*_BLOCK_KEY).orderBy("segment")
    running_totals = (
        block_increments.agg(*(F.sum(name).alias(name) for name in measure_cols))
        .unionByName(block_queries, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in measure_cols}
        )
        .filter("is_current IS NOT NULL")
    )

    summary_aggs = [total(F.expr("if(is_current, plays, 0)")).alias("plays")]
    for prefix, condition in (("", "is_current"), ("prev_", "NOT is_current")):
        summary_aggs += [
            whole_minutes(total(F.expr(f"if({condition}, ms, 0)"))).alias(
                f"{prefix}minutes_listened"
            ),
            total(F.expr(f"if({condition}, tracks, 0)")).alias(f"{prefix}track_count"),
            total(F.expr(f"if({condition}, artists, 0)")).alias(
                f"{prefix}artist_count"
            ),
        ]
    summaries = (
        running_totals.groupBy(*_PERIOD_KEY).agg(*summary_aggs).filter("plays > 0")
    )
    results = lookup(
        resolved,
        with_shuffle_hint(with_relative_changes(summaries, _PERIOD_KEY)),
        _PERIOD_KEY,
        "inner",
    )
    return results.select("request_id", "listener_id", *SUMMARY_COLUMNS)


def requested_top_lists(
    requests: DataFrame,
    plays: DataFrame,
    catalog: Catalog,
    limit: int = TOP_LIST_LENGTH,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Return each request's most played tracks and artists, excluding null names. Ties are broken by ascending id."""
    resolved = resolve_requests(requests)
    periods = resolved.selectExpr(
        *_PERIOD_KEY, "period_start AS first", "period_end AS last"
    )
    block_key = [*_BLOCK_KEY, "list_name"]
    with scale_tasks_for(plays), ScratchDir(plays.sparkSession) as scratch:
        segment_ranges, segment_counts = _count_by_segment(periods, plays, offset_hours)
        named_entries = _explode_list_entries(
            catalog.tracks.select("track_id").distinct(), catalog
        ).filter("entry_name IS NOT NULL")
        named_entries = scratch.keep(
            named_entries.selectExpr(
                "track_id", "list_name", "struct(entry_id, entry_name) AS entry_id"
            )
        )
        # Entries are replicated per level and period, so dictionary-encode them as integers until the lists are built.
        codes = Codes.of(named_entries, "entry_id", scratch)
        entries = segment_counts.join(
            with_shuffle_hint(codes.encode(named_entries, "entry_id")), "track_id"
        )

        # A top-level block contains all its smaller blocks, so partitioning by it lets rows explode after the shuffle.
        entries = entries.withColumn(
            "longest", F.expr("shiftright(segment, top_level)")
        )
        partitioned = entries.repartition("listener_id", "longest", "entry_id")
        grouped_entries = with_enclosing_blocks(
            partitioned, "segment", "top_level"
        ).groupBy(*block_key, "longest", "entry_id")
        covering_blocks = with_covering_blocks(
            segment_ranges, "first", "last", "top_level"
        ).selectExpr(
            *_PERIOD_KEY,
            "level",
            "block",
            "explode(array('track', 'artist')) AS list_name",
        )
        plays_per_block = grouped_entries.agg(F.sum("count").alias("plays")).drop(
            "longest"
        )
        top_lists = top_k_per_range(
            plays_per_block,
            covering_blocks,
            block_key,
            [*_PERIOD_KEY, "list_name"],
            limit,
        )
        results = codes.decode(
            resolved.join(with_shuffle_hint(top_lists), _PERIOD_KEY), "entry_id"
        )
        return materialize(
            results.select("request_id", "list_name", "rank_no", "entry_id.*", "plays")
        )


def _count_by_segment(
    date_ranges: DataFrame, plays: DataFrame, offset_hours: float
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ranges with ``first`` and ``last`` as segment numbers, and plays per segment and track.

    Ranges entirely outside the play history are dropped. ``top_level`` is the level of the listener's largest blocks.
    """
    dated_plays = plays.select(
        "listener_id", "track_id", local_date("played_at", offset_hours).alias("day")
    )
    date_bounds = dated_plays.agg(
        F.min("day").alias("earliest"), F.max("day").alias("latest")
    )
    overlapping_ranges = lookup(date_ranges.distinct(), date_bounds, []).filter(
        "first <= latest AND last >= earliest"
    )
    clipped_cols = {
        "first": F.greatest("first", "earliest"),
        "last": F.least("last", "latest"),
    }
    date_ranges = materialize(
        overlapping_ranges.withColumns(clipped_cols).select(*date_ranges.columns)
    )

    # Window partitions stay small: a listener has at most one boundary per day of play history.
    boundary_events = date_ranges.selectExpr(
        "listener_id", "stack(2, first, 1, last + 1, -1) AS (day, step)"
    )
    day_window = Window.partitionBy("listener_id").orderBy("day")
    boundary_count = F.count("*").over(Window.partitionBy("listener_id"))
    boundaries = materialize(
        boundary_events.groupBy("listener_id", "day")
        .agg(F.sum("step").alias("step"))
        .select(
            "listener_id",
            "day",
            (F.row_number().over(day_window) - 1).alias("segment"),
            F.least(
                F.log2(boundary_count - 1).cast("int"), F.lit(_MAX_BLOCK_LEVEL)
            ).alias("top_level"),
            F.when(
                F.sum("step").over(day_window) > 0, F.lead("day").over(day_window) - 1
            ).alias("asked_until"),
        )
    )
    starts = boundaries.selectExpr(
        "listener_id", "day AS first", "segment AS first_segment", "top_level"
    )
    ends = boundaries.selectExpr(
        "listener_id", "day - 1 AS last", "segment - 1 AS last_segment"
    )
    segment_ranges = lookup(
        lookup(date_ranges, with_shuffle_hint(starts), ["listener_id", "first"]),
        with_shuffle_hint(ends),
        ["listener_id", "last"],
    )
    return (
        segment_ranges.drop("first", "last").withColumnsRenamed(
            {"first_segment": "first", "last_segment": "last"}
        ),
        _with_segments(dated_plays, boundaries)
        .groupBy(*_SEGMENT_KEY, "track_id")
        .count(),
    )


def _with_segments(dated_plays: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assign each play to its segment, dropping plays outside all requested periods."""

    def date_bucket(date_col: str) -> Column:
        return F.shiftright(F.unix_date(date_col), _SEGMENT_GROUP_LEVEL)

    segments = boundaries.withColumnRenamed("day", "asked_from")
    segment_buckets = segments.withColumn(
        "stretch",
        F.explode(F.sequence(date_bucket("asked_from"), date_bucket("asked_until"))),
    )
    candidates = dated_plays.withColumn("stretch", date_bucket("day")).join(
        with_shuffle_hint(segment_buckets), ["listener_id", "stretch"]
    )
    return candidates.filter("day BETWEEN asked_from AND asked_until")


def _explode_list_entries(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Join the catalog and unpivot each row into one ``track`` list entry and one ``artist`` list entry."""
    stack_expr = (
        "stack(2, 'track', track_id, track_name, 'artist', artist_id, artist_name)"
    )
    return catalog.describe(df).selectExpr(
        "*", f"{stack_expr} AS (list_name, entry_id, entry_name)"
    )
