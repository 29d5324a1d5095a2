"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtrail import queries
from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS
from playtrail.jobs.audit import LOAD_LOG_TABLE, REFRESH_LOG_TABLE
from playtrail.jobs.compaction import compact_plays, compact_table
from playtrail.jobs.erasure import LISTENER_TABLES, erase_unlinked_accounts
from playtrail.jobs.full_run import run_pipeline
from playtrail.jobs.ingest import QUARANTINE_TABLE, backfill, ingest
from playtrail.jobs.recovery import reconcile_history, recover_quarantined_items
from playtrail.jobs.refresh import FACT_TABLE, refresh_fact, refresh_table, update_fact
from playtrail.jobs.report import write_report
from playtrail.plans.catalog import Catalog
from playtrail.plans.cursors import DEFAULT_CURSOR_POLICY, CursorRule
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.plans.periods import Period
from playtrail.plans.report import TOP_LIST_LENGTH
from playtrail.schemas import SINGLE_ACCOUNT, PER_LISTENER
from playtrail.session import build_session
from playtrail.sources.landing import read_saved_responses, stream_pages
from playtrail.sources.scratch import scratch_scope
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming import alerts, plays
from playtrail.streaming.feed import start_ingest
from playtrail.streaming.runtime import Schedule, read_table_stream

Options = argparse.Namespace

# Maps each live table to the streaming job that maintains it and to its source table.
_LIVE_TABLES = {
    "enriched_plays": (plays.start_enrichment, "plays"),
    "hourly_activity": (plays.start_hourly_activity, "plays"),
    "month_to_date": (plays.start_month_to_date, "plays"),
    "trending_tracks": (plays.start_trending_tracks, "plays"),
    "sessions": (plays.start_sessions, "plays"),
    "stall_alerts": (alerts.start_stall_alerts, LOAD_LOG_TABLE),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``playtrail.queries``, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name not in ("common", "sql")
    )
    return {
        name: function
        for module in (
            import_module(f"{queries.__name__}.{module_name}")
            for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_cursor_rule(options: Options) -> CursorRule:
    return CursorRule(
        timedelta(minutes=options.overlap_minutes),
        timedelta(hours=options.lookback_hours),
    )


def _build_feed_kwargs(warehouse: Warehouse, options: Options) -> dict[str, Any]:
    pages = (
        read_saved_responses(warehouse.spark, options.feed)
        if options.bare_answers
        else options.feed
    )
    by = (
        SINGLE_ACCOUNT
        if options.single_account or options.bare_answers
        else PER_LISTENER
    )
    return {"pages": pages, "by": by, "strict": options.strict}


def _import(warehouse: Warehouse, options: Options) -> object:
    """Create tables from plain <name>.parquet exports without copying the files."""
    warehouse.import_tables(options.source, options.tables)
    return options.tables


def _ingest(warehouse: Warehouse, options: Options) -> object:
    """Incrementally load landed items that are newer than their cursors."""
    return ingest(
        warehouse,
        now=options.now,
        rule=_build_cursor_rule(options),
        cursor=options.cursor,
        **_build_feed_kwargs(warehouse, options),
    )


def _backfill(warehouse: Warehouse, options: Options) -> object:
    """Load all landed items regardless of age."""
    return backfill(
        warehouse, tables=options.tables, **_build_feed_kwargs(warehouse, options)
    )


def _salvage(warehouse: Warehouse, options: Options) -> object:
    """Recover the valid items from pages that were quarantined for an invalid item."""
    return dict(
        recover_quarantined_items(warehouse, options.feed)
        .groupBy("outcome")
        .count()
        .collect()
    )


def _reconcile(warehouse: Warehouse, options: Options) -> object:
    """Replay landed pages, reconcile the plays against account exports, and insert missing plays."""
    findings = reconcile_history(
        warehouse,
        options.feed,
        warehouse.spark.read.parquet(options.exports),
        _build_cursor_rule(options),
    )
    return dict(findings.groupBy("finding").count().collect())


def _erase(warehouse: Warehouse, options: Options) -> object:
    """Rewrite tables without unlinked accounts, and list the superseded folders to delete."""
    return {
        name: {**result._asdict(), "to_delete": warehouse.table(name).unused_folders()}
        for name, result in erase_unlinked_accounts(warehouse, options.tables).items()
    }


def _build_schedule(options: Options) -> Schedule:
    return Schedule(
        options.checkpoint,
        timedelta(seconds=options.every_seconds) if options.every_seconds else None,
    )


def _await_stream(stream: StreamingQuery) -> object:
    stream.awaitTermination()
    return {
        "last_batch": stream.lastProgress["batchId"] if stream.lastProgress else None
    }


def _stream(warehouse: Warehouse, options: Options) -> object:
    """Ingest landed pages as a stream, resuming from the checkpoint."""
    pages = stream_pages(warehouse.spark, options.feed, options.files_per_batch)
    by = SINGLE_ACCOUNT if options.single_account else PER_LISTENER
    return _await_stream(
        start_ingest(
            pages, warehouse, _build_schedule(options), _build_cursor_rule(options), by
        )
    )


def _follow(warehouse: Warehouse, options: Options) -> object:
    """Maintain a live table from plays or audit log entries that arrive as Parquet files."""
    start_stream, source_table = _LIVE_TABLES[options.table]
    stream_df = read_table_stream(
        warehouse.spark, options.input, source_table, options.files_per_batch
    )
    readers = {
        "catalog": lambda: Catalog.read(warehouse.read),
        "tracks": lambda: warehouse.read("tracks"),
    }
    static_inputs = {
        name: read()
        for name, read in readers.items()
        if name in inspect.signature(start_stream).parameters
    }
    return _await_stream(
        start_stream(
            stream_df,
            table=warehouse.table(options.table),
            schedule=_build_schedule(options),
            **static_inputs,
        )
    )


def _refresh(warehouse: Warehouse, options: Options) -> object:
    """Rebuild the fact table, or update it incrementally."""
    return {
        FACT_TABLE: (update_fact if options.incremental else refresh_fact)(
            warehouse, options.offset_hours
        )
    }


def _derive(warehouse: Warehouse, options: Options) -> object:
    """Overwrite a table with the result of a SQL file that references its input tables in braces."""
    return {
        options.table: refresh_table(
            warehouse, options.table, options.sql_file.read_text(encoding="utf-8")
        )
    }


def _report(warehouse: Warehouse, options: Options) -> object:
    """Write the report tables for a period, by default the month to date."""
    output = Warehouse(warehouse.spark, options.output) if options.output else None
    date_kwargs = {"today": options.today, "start": options.start, "end": options.end}
    return write_report(warehouse, **date_kwargs, output=output, top=options.top)


def _run(warehouse: Warehouse, options: Options) -> object:
    """Ingest, rebuild the fact table and write the report."""
    time_kwargs = {
        "now": options.now,
        "start": options.start,
        "end": options.end,
        "offset_hours": options.offset_hours,
    }
    return run_pipeline(
        warehouse,
        **time_kwargs,
        rule=_build_cursor_rule(options),
        **_build_feed_kwargs(warehouse, options),
    )


def _compact(warehouse: Warehouse, options: Options) -> object:
    """Compact small files in the tables that receive appends or updates."""
    table_names = (
        "artists",
        "albums",
        "tracks",
        QUARANTINE_TABLE,
        LOAD_LOG_TABLE,
        REFRESH_LOG_TABLE,
    )
    tables = {name: warehouse.table(name) for name in table_names}
    row_counts = {
        name: compact_table(table)
        for name, table in tables.items()
        if len(table.current().parts) > 1
    }
    return {"plays": compact_plays(warehouse, options.offset_hours), **row_counts}


def _unused(warehouse: Warehouse, options: Options) -> object:
    """List the folders that the latest table versions no longer reference. Nothing is deleted."""
    return [
        folder
        for name in options.tables
        for folder in warehouse.table(name).unused_folders()
    ]


def _query(warehouse: Warehouse, options: Options) -> object:
    """Write the result of a predefined query to a new Parquet folder."""
    query = get_named_queries()[options.name]
    period = (
        Period.chosen(date.today(), options.start, options.end)
        if options.start or options.end
        else None
    )
    date_kwargs = {"now": options.now, "period": period, "cutoff": options.cutoff}
    query_kwargs = {name: value for name, value in date_kwargs.items() if value}
    query(warehouse.spark, warehouse.root, **query_kwargs).write.parquet(options.output)
    return options.output


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Timestamps are ISO 8601 and default to UTC."""
    feed, cursors, clock, offset, period, schedule = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    feed.add_argument("--feed", required=True, help="landing folder")
    feed.add_argument(
        "--single-account",
        action="store_true",
        help="keep one history without a listener column",
    )
    feed.add_argument(
        "--bare-answers",
        action="store_true",
        help="lines are one account's answers as received",
    )
    feed.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad page instead of setting it aside",
    )
    cursors.add_argument(
        "--overlap-minutes",
        type=float,
        default=DEFAULT_CURSOR_POLICY.overlap / timedelta(minutes=1),
    )
    cursors.add_argument(
        "--lookback-hours",
        type=float,
        default=DEFAULT_CURSOR_POLICY.lookback / timedelta(hours=1),
    )
    clock.add_argument(
        "--now", type=datetime.fromisoformat, help="the moment of the run"
    )
    offset.add_argument(
        "--offset-hours",
        type=float,
        default=LOCAL_UTC_OFFSET_HOURS,
        help="local time minus UTC",
    )
    period.add_argument(
        "--start", type=date.fromisoformat, help="first local date of the report"
    )
    period.add_argument(
        "--end", type=date.fromisoformat, help="last local date of the report"
    )
    schedule.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    schedule.add_argument(
        "--every-seconds",
        type=float,
        help="keep running; by default, stop when caught up",
    )
    schedule.add_argument("--files-per-batch", type=int)

    parser = argparse.ArgumentParser(
        prog="playtrail", description="Listening-history jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        job: Callable[[Warehouse, Options], object],
        *parents: argparse.ArgumentParser,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_option = add_command("import", _import)
    add_option("--source", required=True, help="folder of the exports")
    add_option("--tables", nargs="+", default=list(LOAD_ORDER))

    add_option = add_command("ingest", _ingest, feed, cursors, clock)
    add_option(
        "--cursor", type=datetime.fromisoformat, help="one cursor for all listeners"
    )

    add_option = add_command("backfill", _backfill, feed)
    add_option("--tables", nargs="+", choices=LOAD_ORDER, default=LOAD_ORDER)

    add_option = add_command("stream", _stream, cursors, schedule)
    add_option("--feed", required=True, help="landing folder")
    add_option(
        "--single-account",
        action="store_true",
        help="keep one history without a listener column",
    )

    add_option = add_command("salvage", _salvage)
    add_option("--feed", required=True, help="landing folder")

    add_option = add_command("reconcile", _reconcile, cursors)
    add_option("--feed", required=True, help="landing folder")
    add_option(
        "--exports", required=True, help="Parquet files with the columns of plays"
    )

    add_option = add_command("erase", _erase)
    add_option("--tables", nargs="+", default=LISTENER_TABLES)

    add_option = add_command("follow", _follow, schedule)
    add_option("table", choices=_LIVE_TABLES)
    add_option("--input", required=True, help="folder in which the rows arrive")

    add_option = add_command("refresh", _refresh, offset)
    add_option("--incremental", action="store_true")

    add_option = add_command("derive", _derive)
    add_option("--table", required=True)
    add_option("--sql-file", required=True, type=Path)

    add_option = add_command("report", _report, period)
    add_option("--today", type=date.fromisoformat)
    add_option(
        "--output", help="root folder of the report tables, by default the warehouse"
    )
    add_option(
        "--top", type=int, default=TOP_LIST_LENGTH, help="length of the top lists"
    )

    add_command("run", _run, feed, cursors, clock, offset, period)
    add_command("compact", _compact, offset)

    add_option = add_command("unused", _unused)
    add_option("--tables", nargs="+", required=True)

    add_option = add_command("query", _query, clock, period)
    add_option(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_option(
        "--cutoff",
        type=date.fromisoformat,
        help="models learn from the dates before this one",
    )
    add_option("--output", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its result as JSON. On error, the process exits with a non-zero status."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        print(json.dumps(options.job(Warehouse(spark, options.warehouse), options)))
