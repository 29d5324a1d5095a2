"""Audit logging: ``etl_logs`` for ingest runs and ``refresh_logs`` for table refreshes.

A failed audit write is reported to the Python logger and never fails the job.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql.types import StructType

from playtrail.schemas import PER_LISTENER, SCHEMAS, declared_schema
from playtrail.sources.table import Table
from playtrail.sources.warehouse import Warehouse

LOAD_LOG_TABLE = "etl_logs"
REFRESH_LOG_TABLE = "refresh_logs"

# The placeholder table name for run-level start and end entries, and the audit entry statuses.
RUN_LEVEL_SCOPE = "ALL"
START = "START"
SUCCESS = "SUCCESS"
SKIP = "SKIP"
FAILURE = "FAILURE"

_log = logging.getLogger(__name__)


def format_error(error: BaseException) -> str:
    """Format an exception as the message of a ``FAILURE`` entry."""
    return f"{type(error).__name__}: {error}"


def _append_log_entries(
    table: Table, schema: StructType, entries: Sequence[dict[str, Any]]
) -> None:
    try:
        arrow_table = pa.table(
            {name: [entry.get(name) for entry in entries] for name in schema.names}
        )
        table.append(table.spark.createDataFrame(arrow_table, schema).coalesce(1))
    except Exception:
        _log.exception("could not append to the audit log %s: %s", table.path, entries)


class LoadAudit:
    """Audit logger for one ingest run. Entries are buffered and written in batches to limit small files."""

    def __init__(self, warehouse: Warehouse, by: Sequence[str] = PER_LISTENER):
        self._table = warehouse.table(LOAD_LOG_TABLE)
        self._schema = declared_schema(LOAD_LOG_TABLE, by)
        self._pending: list[dict[str, Any]] = []
        self._last_time = datetime.min.replace(tzinfo=timezone.utc)

    def note(self, table_name: str, status: str, row_count: int, message: str) -> None:
        """Buffer an entry. Timestamps are strictly increasing so that readers can recover the order."""
        self._last_time = max(
            datetime.now(timezone.utc), self._last_time + timedelta(microseconds=1)
        )
        self._pending.append(
            {
                "table_name": table_name,
                "status": status,
                "row_count": row_count,
                "message": message,
                "created_at": self._last_time,
            }
        )

    def flush(self) -> None:
        """Write the buffered entries."""
        entries, self._pending = self._pending, []
        _append_log_entries(self._table, self._schema, entries)


def run_audited_refresh(
    warehouse: Warehouse, table_name: str, write_fn: Callable[[], int]
) -> int:
    """Run ``write_fn``, log its start and outcome, and return its row count. Errors are re-raised."""

    def log_entry(**entry: Any) -> None:
        _append_log_entries(
            warehouse.table(REFRESH_LOG_TABLE), SCHEMAS[REFRESH_LOG_TABLE], [entry]
        )

    start_time = time.monotonic()
    log_entry(status=START, message=f"refreshing {table_name}")
    try:
        row_count = write_fn()
    except Exception as error:
        log_entry(
            status=FAILURE,
            message=format_error(error),
            runtime_seconds=_seconds_since(start_time),
        )
        raise
    log_entry(
        status=SUCCESS,
        message=f"refreshed {table_name}",
        rows_affected=row_count,
        runtime_seconds=_seconds_since(start_time),
    )
    return row_count


def _seconds_since(start_time: float) -> float:
    return round(time.monotonic() - start_time, 2)
