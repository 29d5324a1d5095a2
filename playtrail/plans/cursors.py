"""Incremental load cursors: the per-history watermark after which plays are ingested from the feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    timestamp_literal,
    to_micros,
    time_bucket,
    to_utc_timestamp_ntz,
)
from playtrail.operators.joins import lookup
from playtrail.operators.merge import first_per_key
from playtrail.operators.ordered import (
    running_max,
    with_quantile_slices,
    with_running_aggregates,
)
from playtrail.plans.feed import FEED_ORDER, Feed, is_rejected_page
from playtrail.schemas import PER_LISTENER
from playtrail.sources.scratch import ScratchDir, materialize

PLAY_KEY = ("listener_id", "played_at")


@dataclass(frozen=True)
class CursorRule:
    """Sets the cursor ``overlap`` before the latest play, so that late-arriving plays within that window still load.

    A history without plays starts ``lookback`` before the current time, or has no cursor if that is ``None``.
    """

    overlap: timedelta = timedelta(minutes=30)
    lookback: timedelta | None = timedelta(hours=72)

    def __post_init__(self) -> None:
        if self.overlap < timedelta(0):
            raise ValueError("the overlap must not be negative")

    def cursor(self, last_played_at: Column, now: Column) -> Column:
        """Return the cursor timestamp, truncated to the millisecond precision of feed requests."""
        return F.coalesce(
            _subtract_interval(last_played_at, self.overlap), self.first_cursor(now)
        )

    def first_cursor(self, now: Column) -> Column:
        """Return the initial cursor for a history without plays."""
        return (
            F.lit(None).cast("timestamp_ltz")
            if self.lookback is None
            else _subtract_interval(now, self.lookback)
        )


DEFAULT_CURSOR_POLICY = CursorRule()


def _subtract_interval(timestamp: Column, interval: timedelta) -> Column:
    return F.timestamp_millis(
        F.unix_millis(
            F.timestamp_micros(F.unix_micros(timestamp) - to_micros(interval))
        )
    )


def is_after_cursor() -> Column:
    """Return a predicate that is true when ``played_at`` is strictly after ``cursor``, or the cursor is null."""
    return F.expr("cursor IS NULL OR played_at > cursor")


def latest_play_times(plays: DataFrame, by: Sequence[str] = PER_LISTENER) -> DataFrame:
    """Return ``last_played_at`` for each history."""
    return plays.groupBy(*by).agg(F.max("played_at").alias("last_played_at"))


def recent_plays(
    plays: DataFrame,
    scratch: ScratchDir,
    policy: CursorRule = DEFAULT_CURSOR_POLICY,
    by: Sequence[str] = PER_LISTENER,
) -> DataFrame:
    """Return each history's plays at or after its cursor.

    These rows yield the same cursors as the full table and contain every key that an item after the cursor
    could duplicate. The join key includes a time bucket, so no task receives an entire history, and
    plays before the earliest cursor are pruned at the scan.
    """
    bucket_width = policy.overlap + timedelta(milliseconds=1)
    latest_plays = latest_play_times(plays, by).withColumn(
        "cursor", _subtract_interval(F.col("last_played_at"), policy.overlap)
    )
    buckets = F.explode(
        F.sequence(
            time_bucket("cursor", bucket_width),
            time_bucket("last_played_at", bucket_width),
        )
    )
    cursors, bounds = scratch.keep_and_measure(
        latest_plays.select(*by, "cursor", buckets.alias("slot")),
        **time_bounds("cursor"),
    )
    bucketed_plays = filter_played_between(plays, bounds["first"]).withColumn(
        "slot", time_bucket("played_at", bucket_width)
    )
    return (
        lookup(bucketed_plays, cursors, [*by, "slot"], "inner")
        .filter("played_at >= cursor")
        .select(*plays.columns)
    )


def time_bounds(time_col: str = "played_at") -> dict[str, Column]:
    """Return aggregates for the ``first`` and ``last`` timestamp in epoch microseconds, for ``filter_played_between``."""
    return {
        "first": F.min(F.unix_micros(time_col)),
        "last": F.max(F.unix_micros(time_col)),
    }


def filter_played_between(
    plays: DataFrame, first: int | None, last: int | None = None
) -> DataFrame:
    """Filter plays to an inclusive time range, using predicates that can be pushed down to the scan.

    Returns no rows if ``first`` is ``None``. The range has no upper bound if ``last`` is ``None``.
    """
    filtered = plays.filter(
        F.col("played_at") >= F.timestamp_micros(F.lit(first).cast("long"))
    )
    return (
        filtered
        if last is None
        else filtered.filter(F.col("played_at") <= F.timestamp_micros(F.lit(last)))
    )


def listener_cursors(
    listeners: DataFrame,
    plays: DataFrame,
    now: datetime,
    policy: CursorRule = DEFAULT_CURSOR_POLICY,
) -> DataFrame:
    """Return the next fetch cursor for every listener who is linked or has plays."""
    listener_plays = plays.select(*PLAY_KEY).unionByName(
        listeners.select("listener_id"), allowMissingColumns=True
    )
    cursors = latest_play_times(listener_plays).withColumn(
        "cursor", policy.cursor(F.col("last_played_at"), timestamp_literal(now))
    )
    return cursors.select(
        "listener_id",
        to_utc_timestamp_ntz("last_played_at").alias("last_played_at"),
        F.unix_millis("cursor").alias("cursor_ms"),
        to_utc_timestamp_ntz("cursor").alias("cursor_at"),
        F.isnull("last_played_at").alias("is_fallback"),
    )


def with_cursor(
    items: DataFrame,
    plays: DataFrame,
    now: datetime,
    policy: CursorRule = DEFAULT_CURSOR_POLICY,
    by: Sequence[str] = PER_LISTENER,
) -> DataFrame:
    """Add a ``cursor`` column to each item, derived from the stored plays of its history."""
    cursor = policy.cursor(F.col("last_played_at"), timestamp_literal(now))
    return (
        lookup(items, latest_play_times(plays, by), by)
        .withColumn("cursor", cursor)
        .drop("last_played_at")
    )


def with_page_cursors(
    pages: DataFrame,
    plays: DataFrame,
    policy: CursorRule = DEFAULT_CURSOR_POLICY,
    by: Sequence[str] = PER_LISTENER,
) -> DataFrame:
    """Add the ``cursor`` that would apply to each page if every page were loaded in a separate run.

    Pages need not be processed sequentially. Once a listener has a play, any newer item passes the cursor,
    so the latest play is a running maximum over the pages. For a listener without plays, that
    maximum starts at the first page with an item inside the lookback window.
    """
    passes_initial_cursor = F.coalesce(
        F.col("newest_played_at") > policy.first_cursor(F.col("fetched_at")),
        F.isnotnull("newest_played_at"),
    )
    initial_state = (
        pages.filter(passes_initial_cursor)
        .select(*by, "page_id")
        .unionByName(plays.select(*by, "played_at"), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.min("page_id").alias("first_page_id"),
            F.max("played_at").alias("last_stored"),
        )
    )
    newest_loaded = F.expr(
        "if(last_stored IS NOT NULL OR page_id >= first_page_id, newest_played_at, NULL)"
    )
    pages_with_last_loaded = with_running_aggregates(
        lookup(with_quantile_slices(pages, "page_id", "page_range"), initial_state, by),
        by,
        ["page_id"],
        F.col("page_range"),
        include_current=False,
        last_loaded=running_max(newest_loaded),
    )
    cursor = policy.cursor(
        F.greatest("last_stored", "last_loaded"), F.col("fetched_at")
    )
    return pages_with_last_loaded.select(*pages.columns, cursor.alias("cursor"))


def items_after_page_cursors(
    feed: Feed,
    plays: DataFrame,
    policy: CursorRule = DEFAULT_CURSOR_POLICY,
    by: Sequence[str] = PER_LISTENER,
) -> DataFrame:
    """Return the items that pass the cursor filter when the cursor advances after every page."""
    cursors = with_page_cursors(feed.pages, plays, policy, by).select(
        "page_id", "cursor"
    )
    return (
        lookup(feed.items, cursors, ["page_id"])
        .filter(is_after_cursor())
        .drop("cursor")
    )


def classify_items(
    items: DataFrame,
    plays: DataFrame,
    now: datetime,
    policy: CursorRule = DEFAULT_CURSOR_POLICY,
) -> DataFrame:
    """Classify each item by its outcome in a single ingest run: ``too_old``, ``stored``, ``repeat`` or ``new``.

    ``other_track_kept`` flags a duplicate whose key matches a retained play of a different track.
    """
    with ScratchDir(items.sparkSession) as scratch:
        incoming = with_cursor(
            items.select(*FEED_ORDER, *PLAY_KEY, "track_id"), plays, now, policy
        )
        incoming = incoming.withColumn(
            "passed_at", F.when(is_after_cursor(), F.col("played_at"))
        )
        incoming, bounds = scratch.keep_and_measure(
            incoming, **time_bounds("passed_at")
        )
        existing = filter_played_between(plays, **bounds).join(
            incoming.filter(is_after_cursor()), list(PLAY_KEY), "left_semi"
        )
        return materialize(_assign_item_outcomes(incoming, existing))


def _assign_item_outcomes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    # Stored plays have a null feed position, so they sort before every item with the same key.
    candidates = incoming.unionByName(existing, allowMissingColumns=True).select(
        *FEED_ORDER, *PLAY_KEY, "track_id"
    )
    deduplicated = first_per_key(candidates, PLAY_KEY, FEED_ORDER)
    deduplicated = deduplicated.select(
        *PLAY_KEY, F.struct(*FEED_ORDER, "track_id").alias("holder")
    )
    outcome = (
        F.when(~is_after_cursor(), "too_old")
        .when(F.isnull("holder.page_id"), "stored")
        .when(F.expr("holder.page_id = page_id AND holder.item_pos = item_pos"), "new")
        .otherwise("repeat")
    )
    classified = lookup(incoming, deduplicated, PLAY_KEY).withColumn("outcome", outcome)
    return classified.select(
        *FEED_ORDER,
        "listener_id",
        to_utc_timestamp_ntz("played_at").alias("played_at"),
        "track_id",
        "outcome",
        F.expr(
            "outcome IN ('stored', 'repeat') AND NOT holder.track_id <=> track_id"
        ).alias("other_track_kept"),
    )


def poll_outcomes(
    feed: Feed, plays: DataFrame, policy: CursorRule = DEFAULT_CURSOR_POLICY
) -> DataFrame:
    """Return the cursor, status and counts that each page would produce as a separate ingest run."""
    pages = materialize(with_page_cursors(feed.pages.drop("body"), plays, policy))
    passed_items = lookup(
        feed.items, pages.select("page_id", "cursor"), ["page_id"]
    ).filter(is_after_cursor())
    bounds = passed_items.agg(*time_bounds().values()).first()
    first_page_per_play = passed_items.groupBy(*PLAY_KEY).agg(
        F.min("page_id").alias("page_id")
    )
    inserted_plays = first_page_per_play.join(
        filter_played_between(plays, *bounds), list(PLAY_KEY), "left_anti"
    )
    events = (
        pages.select(
            "page_id",
            "listener_id",
            "cursor",
            is_rejected_page().alias("is_bad"),
            "item_count",
        )
        .unionByName(
            passed_items.selectExpr("page_id", "true AS passed"),
            allowMissingColumns=True,
        )
        .unionByName(
            inserted_plays.selectExpr("page_id", "true AS inserted"),
            allowMissingColumns=True,
        )
    )
    return events.groupBy("page_id").agg(
        F.max("listener_id").alias("listener_id"),
        F.unix_millis(F.max("cursor")).alias("cursor_ms"),
        F.expr("if(bool_or(is_bad), 'FAILURE', 'SUCCESS')").alias("status"),
        F.expr("sum(if(is_bad, 0, item_count))").alias("item_count"),
        F.count("passed").alias("passed"),
        F.count("inserted").alias("inserted"),
    )
