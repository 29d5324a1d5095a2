"""Job that builds the per-listener report tables for a reporting period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, local_today
from playtrail.jobs.refresh import FACT_TABLE, read_fact
from playtrail.operators.joins import lookup
from playtrail.plans import report
from playtrail.plans.fact import sort_newest_first
from playtrail.plans.periods import Period
from playtrail.schemas import history_key_columns
from playtrail.session import scale_tasks_for
from playtrail.sources.scratch import ScratchDir
from playtrail.sources.warehouse import Warehouse

SUMMARY_TABLE = "report_summary"
TOP_TRACKS_TABLE = "report_top_tracks"
TOP_ARTISTS_TABLE = "report_top_artists"
LEADING_ARTISTS_TABLE = "report_leading_artists"
HEATMAP_TABLE = "report_heatmap"
REPORT_PLAYS_TABLE = "report_plays"


def write_report(
    warehouse: Warehouse,
    *,
    today: date | None = None,
    start: date | None = None,
    end: date | None = None,
    output: Warehouse | None = None,
    top: int = report.TOP_LIST_LENGTH,
) -> dict[str, int]:
    """Rebuild the six report tables from the fact table and return their row counts.

    The period runs from ``start`` to ``end`` and defaults to the month up to ``today``. Listeners with
    no plays in the period are omitted. Tables are written to ``output``, which defaults to ``warehouse``.
    Even if the job is interrupted, ``read_report`` returns either the complete old report or the new one.
    """
    output = output or warehouse
    today = today or local_today(
        warehouse.table(FACT_TABLE)
        .current()
        .notes.get("offset_hours", LOCAL_UTC_OFFSET_HOURS)
    )
    period = Period.chosen(today, start, end)
    fact = read_fact(warehouse, period.with_previous)
    key_columns = history_key_columns(fact)

    with scale_tasks_for(fact), ScratchDir(warehouse.spark) as scratch:
        totals = scratch.keep(report.track_totals_from_fact(fact, period, key_columns))
        period_dates = {
            "period_start": period.start,
            "period_end": period.end,
            "prev_start": period.previous.start,
        }
        summary = report.with_change_labels(report.summarize(totals, key_columns))
        heatmap = report.heatmap(fact.filter(period.holds_clock()), key_columns)
        tables = {
            SUMMARY_TABLE: summary.withColumns(
                {
                    name: F.lit(day.isoformat()).cast("date")
                    for name, day in period_dates.items()
                }
            ),
            TOP_TRACKS_TABLE: report.top_tracks(
                totals, key_columns, top
            ).sortWithinPartitions(*key_columns, "rank_no"),
            TOP_ARTISTS_TABLE: report.top_artists(
                totals, key_columns, top
            ).sortWithinPartitions(*key_columns, "rank_no"),
            LEADING_ARTISTS_TABLE: report.leading_artists(totals, key_columns),
            HEATMAP_TABLE: heatmap.orderBy(
                *key_columns, "played_dayofweek", "played_hour"
            ),
            REPORT_PLAYS_TABLE: sort_newest_first(
                report.play_history(fact, period, key_columns)
            ),
        }
        return output.replace_tables(tables)


def read_report(output: Warehouse) -> dict[str, DataFrame]:
    """Read the six tables of the latest fully written report."""
    return output.read_together(SUMMARY_TABLE)


def read_overview(output: Warehouse) -> DataFrame:
    """Return the stored summary joined with each listener's top track, which is null if no track has a name."""
    tables = read_report(output)
    summary = tables[SUMMARY_TABLE]
    top_tracks = tables[TOP_TRACKS_TABLE].filter("rank_no = 1")
    key_columns = history_key_columns(summary)
    top_track_details = top_tracks.selectExpr(
        *key_columns,
        "track_id top_track_id",
        "track_name top_track_name",
        "plays top_track_plays",
    )
    return lookup(summary, top_track_details, key_columns)
