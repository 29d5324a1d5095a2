"""Strict parsers for feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept other formats, year 0000 and trailing text, so each cast is guarded by a regex.
_DATETIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_TIMEZONE_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_PLAY_TIME_PATTERN = rf"\A({_DATETIME_PATTERN})(?:{_TIMEZONE_PATTERN})?\z"
_RELEASE_DATE_PATTERN = r"\A(?!0000)\d{4}(-\d\d){0,2}\z"


def parse_play_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]`` as a timestamp, or return null if invalid.

    The time zone defaults to UTC. The offset is applied manually because Spark's cast only supports
    offsets up to 18 hours.
    """
    unadjusted_ts = F.concat(
        F.regexp_extract(text, _PLAY_TIME_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp_ltz")
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    offset_minutes = (
        F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    )
    return F.timestamp_micros(
        F.unix_micros(unadjusted_ts) - offset_minutes * 60_000_000
    )


def parse_release_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, ``YYYY-MM`` or ``YYYY`` as a date, or return null if invalid.

    A missing month or day defaults to 1.
    """
    return F.when(text.rlike(_RELEASE_DATE_PATTERN), text.try_cast("date"))


def json_sentinel(text: Column | str) -> Column:
    """Return a sentinel derived from the text's hash, so that in practice the text cannot contain it."""
    return F.hex(F.xxhash64(text))


def wrap_json_with_sentinels(text: str, sentinel: str) -> Column:
    """Build the JSON ``{"parts": [sentinel, text, sentinel]}``, with each sentinel as ``{"seal": ...}``.

    Spark's JSON functions stop after the first value and ignore trailing content. The text is exactly
    one JSON value if the wrapped document parses to three parts with both sentinels in place.
    """
    return F.expr(
        f"""concat('{{"parts":[{{"seal":"', {sentinel}, '"}},', {text}, ',{{"seal":"', {sentinel}, '"}}]}}')"""
    )
