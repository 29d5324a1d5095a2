"""Report periods, defined as inclusive ranges of local dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    LOCAL_UTC_OFFSET_HOURS,
    ONE_DAY,
    local_date,
    local_midnight,
)
from playtrail.operators.joins import lookup
from playtrail.schemas import PER_LISTENER


@dataclass(frozen=True)
class Period:
    """A range of local dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def chosen(
        cls, today: date, start: date | None = None, end: date | None = None
    ) -> Period:
        """Create a period from the given dates, defaulting to month-to-date as of ``today``."""
        if start is None and end is None:
            return cls(today.replace(day=1), today)
        if start is None or end is None:
            raise ValueError("a period needs both its start and its end, or neither")
        return cls(start, end)

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    @property
    def previous(self) -> Period:
        """The immediately preceding period of the same length, rather than the previous calendar month."""
        return Period(self.start - timedelta(days=self.days), self.start - ONE_DAY)

    @property
    def with_previous(self) -> Period:
        """The range covering both this period and the previous one."""
        return Period(self.previous.start, self.end)

    def month_starts(self) -> list[date]:
        """Return the first day of every month that overlaps the period."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        return [
            date(month // 12, month % 12 + 1, 1)
            for month in range(first_month, last_month + 1)
        ]

    def holds_clock(self, timestamp_col: str = "played_at") -> Column:
        """Return whether a local ``TIMESTAMP_NTZ`` column, as in the fact table, falls within the period."""
        return F.expr(
            f"`{timestamp_col}` >= TIMESTAMP_NTZ '{self.start}' AND `{timestamp_col}` < TIMESTAMP_NTZ '{self.end + ONE_DAY}'"
        )

    def holds_instant(
        self,
        timestamp_col: str = "played_at",
        offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
    ) -> Column:
        """Return whether a UTC timestamp column, as in the plays table, falls within the period."""
        start_ts, end_ts = (
            local_midnight(day, offset_hours)
            for day in (self.start, self.end + ONE_DAY)
        )
        return (F.col(timestamp_col) >= start_ts) & (F.col(timestamp_col) < end_ts)


def first_play_dates(
    plays: DataFrame,
    by: Sequence[str] = PER_LISTENER,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Return each group's ``first_play_date``, the earliest local date that a report can start on."""
    return plays.groupBy(*by).agg(
        local_date(F.min("played_at"), offset_hours).alias("first_play_date")
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add each request's current and previous period, or nulls if its dates are incomplete or reversed."""
    is_default = "start_date IS NULL AND end_date IS NULL"
    return requests.selectExpr(
        "*",
        f"""CASE WHEN {is_default} THEN trunc(requested_on, 'month')
                 WHEN start_date <= end_date THEN start_date END AS period_start""",
        f"CASE WHEN {is_default} THEN requested_on WHEN start_date <= end_date THEN end_date END AS period_end",
        "datediff(period_end, period_start) + 1 AS period_days",
        "date_sub(period_start, period_days) AS prev_start",
        "date_sub(period_start, 1) AS prev_end",
    )


def validate_requests(
    requests: DataFrame, plays: DataFrame, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Resolve requests and assign each a ``status``: ``incomplete``, ``reversed``, ``out_of_range`` or ``ok``.

    Valid dates range from the listener's first play to the request date.
    """
    first_plays = first_play_dates(plays, PER_LISTENER, offset_hours)
    status = F.expr(
        """CASE WHEN (start_date IS NULL) != (end_date IS NULL) THEN 'incomplete'
                WHEN start_date > end_date THEN 'reversed'
                WHEN first_play_date <= period_start AND period_end <= requested_on THEN 'ok'
                ELSE 'out_of_range' END"""
    )
    return lookup(resolve_requests(requests), first_plays, PER_LISTENER).select(
        "request_id",
        "listener_id",
        "first_play_date",
        status.alias("status"),
        "period_start",
        "period_end",
        "period_days",
        "prev_start",
        "prev_end",
    )
