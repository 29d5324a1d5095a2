"""Conversions between stored timestamps and wall-clock time.

All conversions use epoch microseconds, so results are independent of the session and system
time zones.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtrail.functions.measures import floor_div

# Default UTC offset of local time. The offset is fixed, with no daylight saving adjustment.
LOCAL_UTC_OFFSET_HOURS = 7

ONE_DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. A naive ``datetime`` is interpreted as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - _EPOCH)))


def local_midnight(day: date, offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Return a timestamp literal for the start of a local date.

    Comparing stored timestamps with this literal allows predicate pushdown to the Parquet scan,
    whereas filtering on an offset-adjusted column does not.
    """
    return timestamp_literal(
        datetime.combine(day, time(), timezone(timedelta(hours=offset_hours)))
    )


def local_today(
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS, now: datetime | None = None
) -> date:
    """Return the local date at ``now``, which defaults to the current time."""
    now = now or datetime.now(timezone.utc)
    aware_now = now if now.tzinfo else now.replace(tzinfo=timezone.utc)
    return aware_now.astimezone(timezone(timedelta(hours=offset_hours))).date()


def _local_micros(timestamp: Column | str, offset_hours: float) -> Column:
    return F.unix_micros(timestamp) + to_micros(timedelta(hours=offset_hours))


def to_local_timestamp(
    timestamp: Column | str, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> Column:
    """Convert a timestamp to local wall-clock time as ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", _local_micros(timestamp, offset_hours), epoch)


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to UTC wall-clock time as ``TIMESTAMP_NTZ``."""
    return to_local_timestamp(timestamp, 0)


def time_bucket(
    timestamp: Column | str, width: timedelta, offset_hours: float = 0
) -> Column:
    """Return a timestamp's bucket index: the number of whole ``width`` intervals since the local epoch."""
    return floor_div(_local_micros(timestamp, offset_hours), to_micros(width))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return hours since the epoch. As a partition key, this splits even the longest history into thousands of groups."""
    return time_bucket(timestamp, timedelta(hours=1))


def local_date(
    timestamp: Column | str, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> Column:
    """Return the local date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket(timestamp, ONE_DAY, offset_hours).cast("int")
    )


def local_month(
    timestamp: Column | str, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> Column:
    """Return the first day of a timestamp's local month."""
    return F.trunc(local_date(timestamp, offset_hours), "month")


def month_start(local_time: Column | str) -> Column:
    """Truncate a wall-clock timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(local_time), "month")


def day_of_week(local_time: Column | str) -> Column:
    """Return the day of the week of a wall-clock timestamp or date, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(local_time) - 1


def day_type(local_time: Column | str) -> Column:
    """Return ``Weekend`` for Saturday and Sunday, otherwise ``Weekday``."""
    return F.when(F.weekday(local_time) >= 5, "Weekend").otherwise("Weekday")


def calendar_columns(local_time: Column | str) -> dict[str, Column]:
    """Derive the fact table's calendar columns from a local wall-clock timestamp."""
    return {
        "played_hour": F.hour(local_time),
        "played_day": F.dayofmonth(local_time),
        "played_dayofweek": day_of_week(local_time),
        "played_daytype": day_type(local_time),
        "played_month": F.month(local_time),
    }
