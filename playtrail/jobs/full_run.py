"""End-to-end pipeline: ingest, fact table refresh and report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, local_today
from playtrail.jobs.ingest import ingest
from playtrail.jobs.refresh import FACT_TABLE, refresh_fact
from playtrail.jobs.report import write_report
from playtrail.plans.cursors import DEFAULT_CURSOR_POLICY, CursorRule
from playtrail.plans.periods import Period
from playtrail.schemas import PER_LISTENER
from playtrail.sources.warehouse import Warehouse


def run_pipeline(
    warehouse: Warehouse,
    pages: DataFrame | str,
    *,
    now: datetime | None = None,
    start: date | None = None,
    end: date | None = None,
    rule: CursorRule = DEFAULT_CURSOR_POLICY,
    by: Sequence[str] = PER_LISTENER,
    strict: bool = False,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> dict[str, int]:
    """Ingest landed pages, refresh the fact table and write the report. Return the rows written per table.

    Each job reads only the persisted output of the previous one, and a failure stops downstream jobs.
    The report covers ``start`` to ``end``, defaulting to the local month up to ``now``.
    """
    period = Period.chosen(local_today(offset_hours, now), start, end)
    ingest_counts = ingest(warehouse, pages, now=now, rule=rule, by=by, strict=strict)
    fact_count = refresh_fact(warehouse, offset_hours)
    report_counts = write_report(warehouse, start=period.start, end=period.end)
    return {**ingest_counts, FACT_TABLE: fact_count, **report_counts}
