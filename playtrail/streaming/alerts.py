"""Alerts for ingest runs that do not finish before their deadline.

A stream-stream self-join would pair all of a listener's start and end events in one task.
Instead, audit lines that cannot be evaluated yet are buffered in a small state table next to the
alerts table, and each micro-batch evaluates them together with its new lines.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtrail.functions.clock import to_micros
from playtrail.plans.run_health import (
    IS_RUN_END,
    IS_RUN_START,
    RUN_TIMEOUT,
    find_stalled_runs,
)
from playtrail.sources.scratch import ScratchDir
from playtrail.sources.table import CommitMetadata, Table
from playtrail.streaming.runtime import MAX_LAG, Schedule, finalize_stream, write_stream

_ALERT_SCHEMA = (
    "listener_id BIGINT, started_at TIMESTAMP_NTZ, deadline_at TIMESTAMP_NTZ"
)

# Each alerts commit records the matching version of the pending table, so both advance atomically.
_PENDING_VERSION_KEY = "waiting lines"
_EVALUATED_UNTIL_KEY = "judged until"


def _get_pending_table(alerts_table: Table) -> Table:
    return Table(alerts_table.spark, f"{alerts_table.path}_waiting")


def _read_pending_lines(alerts_table: Table) -> DataFrame | None:
    version_number = alerts_table.current().notes.get(_PENDING_VERSION_KEY)
    pending_table = _get_pending_table(alerts_table)
    return (
        pending_table.read(pending_table.version(version_number))
        if version_number
        else None
    )


def start_stall_alerts(
    audit_lines: DataFrame,
    table: Table,
    schedule: Schedule,
    deadline: timedelta = RUN_TIMEOUT,
    max_lag: timedelta = MAX_LAG,
) -> StreamingQuery:
    """Start a stream that appends one alert per run with no end event, once ``deadline`` plus ``max_lag`` has passed.

    Late lines from an already evaluated period are dropped, so a run never raises a duplicate alert.
    """
    created_micros = F.unix_micros("created_at")

    def process_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        pending_lines = _read_pending_lines(table)
        pending_table = _get_pending_table(table)
        if pending_lines is not None:
            batch_df = batch_df.filter(
                created_micros >= table.current().notes[_EVALUATED_UNTIL_KEY]
            ).unionByName(pending_lines)
        with ScratchDir(table.spark) as scratch:
            lines, metrics = scratch.keep_and_measure(
                batch_df, newest=F.max(created_micros)
            )
            if metrics["newest"] is None:
                return
            watermark = metrics["newest"] - to_micros(max_lag + deadline)
            pending_table.replace(lines.filter(created_micros >= watermark).distinct())
            alerts = find_stalled_runs(
                lines.filter((created_micros < watermark) | F.expr(IS_RUN_END)),
                deadline,
            )
            table.append(
                alerts,
                {
                    **commit_metadata,
                    _PENDING_VERSION_KEY: pending_table.current().number,
                    _EVALUATED_UNTIL_KEY: watermark,
                },
            )

    table.create_if_missing(StructType.fromDDL(_ALERT_SCHEMA))
    run_events = audit_lines.filter(f"{IS_RUN_START} OR {IS_RUN_END}")
    return write_stream(
        run_events.select("listener_id", "table_name", "status", "created_at"),
        table,
        schedule,
        process_batch,
    )


def finalize_stall_alerts(table: Table, deadline: timedelta = RUN_TIMEOUT) -> None:
    """Emit alerts for the remaining unfinished runs. Call only after the audit stream has permanently ended."""
    pending_lines = _read_pending_lines(table)
    if pending_lines is not None:
        finalize_stream(table, find_stalled_runs(pending_lines, deadline))
