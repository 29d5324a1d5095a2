"""Aggregations for the sections of a listening report.

The summary and the top lists are derived from *track totals*: one row per group and track, with the
track's attributes, its ``plays`` in the current period and its ``prev_plays`` in the previous one.
``by`` sets the grouping keys: ``PER_LISTENER`` for a report per listener, ``SINGLE_ACCOUNT`` for one overall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS
from playtrail.functions.measures import (
    format_percent_change,
    relative_change,
    total,
    whole_minutes,
)
from playtrail.operators.ordered import running_sum, with_running_aggregates
from playtrail.operators.ranking import (
    top_rows_with_ties,
    with_global_row_number,
    top_n_per_group,
)
from playtrail.plans.catalog import Catalog
from playtrail.plans.periods import Period
from playtrail.schemas import PER_LISTENER

TOP_LIST_LENGTH = 5

# Maps each measure column to the prefix of its change and label columns.
MEASURES = {
    "minutes_listened": "minutes",
    "track_count": "track",
    "artist_count": "artist",
}
SUMMARY_COLUMNS = tuple(
    column
    for name, prefix in MEASURES.items()
    for column in (name, f"prev_{name}", f"{prefix}_change")
)


def _period_play_counts(is_current: Column) -> tuple[Column, Column]:
    return F.count_if(is_current).alias("plays"), F.count_if(~is_current).alias(
        "prev_plays"
    )


def track_totals_from_fact(
    fact: DataFrame, period: Period, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Compute track totals from the fact table."""
    return (
        fact.filter(period.with_previous.holds_clock())
        .groupBy(
            *by, "track_id", "track_name", "duration_ms", "artist_id", "artist_name"
        )
        .agg(*_period_play_counts(period.holds_clock()))
    )


def track_totals_from_plays(
    plays: DataFrame,
    catalog: Catalog,
    period: Period,
    by: Sequence[str] = PER_LISTENER,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Compute track totals without a fact table, aggregating plays before joining the catalog."""
    return catalog.describe(
        plays.filter(period.with_previous.holds_instant(offset_hours=offset_hours))
        .groupBy(*by, "track_id")
        .agg(*_period_play_counts(period.holds_instant(offset_hours=offset_hours)))
    )


def count_plays(
    plays: DataFrame,
    period: Period,
    by: Sequence[str] = PER_LISTENER,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Count the period's ``plays`` per group and track id. Joined to the catalog, these suffice for the top lists."""
    period_plays = plays.filter(period.holds_instant(offset_hours=offset_hours))
    return period_plays.groupBy(*by, "track_id").agg(F.count("*").alias("plays"))


def summarize(track_totals: DataFrame, by: Sequence[str] = PER_LISTENER) -> DataFrame:
    """Compute minutes, distinct tracks and distinct artists for both periods, with their relative changes.

    Groups without ``plays`` in the current period are omitted. Each track has a single artist, so a
    two-stage aggregation (per artist, then per group) gives exact distinct counts for both.
    """
    artist_aggs, group_aggs = [], []
    for prefix in ("", "prev_"):
        artist_aggs += [
            F.expr(f"sum({prefix}plays) AS {prefix}plays"),
            F.expr(f"sum({prefix}plays * duration_ms) AS {prefix}ms"),
            F.expr(f"count(if({prefix}plays > 0, track_id, NULL)) AS {prefix}tracks"),
        ]
        group_aggs += [
            whole_minutes(total(f"{prefix}ms")).alias(f"{prefix}minutes_listened"),
            F.expr(f"sum({prefix}tracks) AS {prefix}track_count"),
            F.expr(
                f"count(if({prefix}plays > 0, artist_id, NULL)) AS {prefix}artist_count"
            ),
        ]
    artist_totals = track_totals.groupBy(*by, "artist_id").agg(*artist_aggs)
    measures = artist_totals.groupBy(*by).agg(
        F.sum("plays").alias("plays"), *group_aggs
    )
    return with_relative_changes(measures.filter("plays > 0"), [*by, "plays"])


def with_relative_changes(
    measures: DataFrame, leading_cols: Sequence[str]
) -> DataFrame:
    """Select ``leading_cols``, followed by each measure with its previous value and relative change."""
    columns = list(leading_cols)
    for name, prefix in MEASURES.items():
        change = relative_change(F.col(name), F.col(f"prev_{name}"))
        columns += [name, f"prev_{name}", change.alias(f"{prefix}_change")]
    return measures.select(*columns)


def with_change_labels(summary: DataFrame) -> DataFrame:
    """Add each measure's change formatted as a percentage with one decimal place."""
    return summary.withColumns(
        {
            f"{prefix}_label": format_percent_change(F.col(name), F.col(f"prev_{name}"))
            for name, prefix in MEASURES.items()
        }
    )


def track_counts(
    track_totals: DataFrame, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Return the period's plays per track id, excluding null names. Tracks that share a name are not merged."""
    return track_totals.filter("plays > 0 AND track_name IS NOT NULL").select(
        *by, "track_id", "track_name", "plays"
    )


def artist_counts(
    track_totals: DataFrame, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Return the period's plays per artist id, excluding null names. Artists that share a name are not merged."""
    named_totals = track_totals.filter("plays > 0 AND artist_name IS NOT NULL")
    return named_totals.groupBy(*by, "artist_id", "artist_name").agg(
        F.sum("plays").alias("plays")
    )


def _top_list(
    counts: DataFrame, entity: str, by: Sequence[str], limit: int
) -> DataFrame:
    ranked = top_n_per_group(counts, by, [F.desc("plays"), f"{entity}_id"], limit)
    return ranked.select(*by, "rank_no", f"{entity}_id", f"{entity}_name", "plays")


def top_tracks(
    track_totals: DataFrame,
    by: Sequence[str] = PER_LISTENER,
    limit: int = TOP_LIST_LENGTH,
) -> DataFrame:
    """Return the most played tracks. Ties are broken by ascending id, so only one track has rank 1."""
    return _top_list(track_counts(track_totals, by), "track", by, limit)


def top_artists(
    track_totals: DataFrame,
    by: Sequence[str] = PER_LISTENER,
    limit: int = TOP_LIST_LENGTH,
) -> DataFrame:
    """Return the most played artists. Ties are broken by ascending id."""
    return _top_list(artist_counts(track_totals, by), "artist", by, limit)


def leading_artists(
    track_totals: DataFrame, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Return all artists tied for the most plays."""
    return top_rows_with_ties(artist_counts(track_totals, by), by, "plays")


def artist_ranking(track_totals: DataFrame) -> DataFrame:
    """Rank all artists across all groups, with a 1-based ``rank_no`` in the same order as the top list."""
    return with_global_row_number(
        artist_counts(track_totals, ()), [F.desc("plays"), "artist_id"], "rank_no"
    )


def heatmap(fact: DataFrame, by: Sequence[str] = PER_LISTENER) -> DataFrame:
    """Count all plays by local weekday and hour. Cells with no plays are omitted."""
    return fact.groupBy(*by, "played_dayofweek", "played_hour").agg(
        F.count("*").alias("plays")
    )


def play_history(
    fact: DataFrame, period: Period, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Return the plays of both periods for groups with at least one play in the current period.

    ``period_name`` is ``current`` or ``previous``, and ``row_no`` numbers each period's plays newest first.
    Besides ``by``, only the local ``played_at`` is required; other fact columns are passed through.
    """
    numbered_plays = with_running_aggregates(
        fact.filter(period.with_previous.holds_clock()),
        by,
        ["played_at"],
        F.expr("unix_date(to_date(played_at)) * 24 + hour(played_at)"),
        descending=True,
        current_no=running_sum(period.holds_clock().cast("int")),
        previous_no=running_sum(period.previous.holds_clock().cast("int")),
    )
    # In descending time order, all current-period plays are counted before any previous-period play.
    return numbered_plays.filter("current_no > 0").select(
        *by,
        F.expr("if(previous_no = 0, 'current', 'previous') AS period_name"),
        F.expr("if(previous_no = 0, current_no, previous_no) AS row_no"),
        *(name for name in fact.columns if name not in by),
    )
