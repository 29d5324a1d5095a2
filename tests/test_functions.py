from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    calendar_columns,
    to_local_timestamp,
    local_date,
    local_midnight,
    local_today,
)
from playtrail.functions.measures import (
    floor_div,
    format_percent_change,
    relative_change,
    whole_minutes,
)
from playtrail.functions.parsing import parse_play_time, parse_release_date
from tests.builders import naive_datetime, make_df, collect_sorted_rows, utc


def apply_column_function(spark, sql_type, values, func):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(collect_sorted_rows(df.withColumn("result", func(F.col("value")))))


def test_parse_play_time_applies_utc_offset_and_preserves_microseconds(spark):
    expected = {
        "2024-03-10T02:30:00": utc("2024-03-10T02:30"),
        "2024-03-10T02:30:00.5Z": utc("2024-03-10T02:30:00.5"),
        "2024-01-01T06:59:59.999999+07:00": utc("2023-12-31T23:59:59.999999"),
        "2024-02-29T23:45:00-00:30": utc("2024-03-01T00:15"),
        "2024-01-02T00:00:00+23:59": utc("2024-01-01T00:01"),
    }
    assert apply_column_function(spark, "STRING", expected, parse_play_time) == expected


def test_parse_play_time_returns_null_for_invalid_input(spark):
    invalid_values = [
        "",
        "just now",
        "2024-01-05",
        "2024-01-05 10:00:00",
        "20240105T170000Z",
        "2023-02-29T10:00:00Z",
        "0000-01-01T00:00:00Z",
        "2024-01-05T24:00:00Z",
        "2024-01-05T23:59:60Z",
        "2024-01-05T10:00:00.1234567Z",
        "2024-01-05T10:00:00+0700",
        "2024-01-05T10:00:00+07:60",
        "2024-01-05T10:00:00Z\n",
        " 2024-01-05T10:00:00Z",
    ]
    assert apply_column_function(
        spark, "STRING", invalid_values, parse_play_time
    ) == dict.fromkeys(invalid_values)


def test_parse_release_date_accepts_partial_dates_and_rejects_invalid_ones(spark):
    valid_dates = {
        "1999": date(1999, 1, 1),
        "2001-07": date(2001, 7, 1),
        "2020-02-29": date(2020, 2, 29),
    }
    expected = valid_dates | dict.fromkeys(
        ["", "0000", "2020-13-45", "2021-02-29", "1999 or so", "1999-1-1", "1999\n"]
    )
    assert (
        apply_column_function(spark, "STRING", expected, parse_release_date) == expected
    )


def test_calendar_columns_roll_over_at_local_midnight(spark):
    utc_df = make_df(
        spark,
        "at TIMESTAMP",
        [(utc("2024-03-31T16:59:59.999999"),), (utc("2024-03-31T17:00"),)],
    )
    local_df = utc_df.select(to_local_timestamp("at").alias("at"))
    assert collect_sorted_rows(local_df.withColumns(calendar_columns("at"))) == [
        (naive_datetime("2024-03-31T23:59:59.999999"), 23, 31, 0, "Weekend", 3),
        (naive_datetime("2024-04-01T00:00"), 0, 1, 1, "Weekday", 4),
    ]


def test_local_dates_support_arbitrary_utc_offsets(spark):
    midnight = utc("1969-12-31T03:30")
    timestamps = [midnight - timedelta(microseconds=1), midnight]
    dates = apply_column_function(
        spark, "TIMESTAMP", timestamps, lambda ts: local_date(ts, -3.5)
    )
    assert list(dates.values()) == [date(1969, 12, 30), date(1969, 12, 31)]
    assert collect_sorted_rows(
        spark.range(1).select(local_midnight(date(1969, 12, 31), -3.5))
    ) == [(midnight,)]
    assert local_today(7, utc("2024-03-31T17:00")) == date(2024, 4, 1)


def test_floor_div_rounds_toward_negative_infinity(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 1]
    assert apply_column_function(
        spark, "BIGINT", values, lambda value: floor_div(value, 7)
    ) == {n: n // 7 for n in values}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1), min_size=20))
@example([150_000, 210_000, 29_999, 30_000, 30_001, 6 * 10**18 + 30_001])
def test_whole_minutes_rounds_half_to_even_at_any_magnitude(spark, durations_ms):
    assert apply_column_function(spark, "BIGINT", durations_ms, whole_minutes) == {
        ms: round(Fraction(ms, 60_000)) for ms in durations_ms
    }


def test_relative_change_and_percent_formatting(spark):
    expected = [
        (0, 0, 0.0, "0.0%"),
        (0, 3, -1.0, "-100.0%"),
        (5, 0, 0.0, "0.0%"),
        (14, 2, 6.0, "600.0%"),
        (15, 16, -0.0625, "-6.2%"),
        (17, 16, 0.0625, "6.2%"),
        (19, 16, 0.1875, "18.8%"),
        (1997, 2000, -0.0015, "-0.2%"),
        (1999, 2000, -0.0005, "0.0%"),
        (2003, 2000, 0.0015, "0.2%"),
    ]
    df = make_df(spark, "now BIGINT, before BIGINT", [row[:2] for row in expected])
    current, previous = F.col("now"), F.col("before")
    assert (
        collect_sorted_rows(
            df.select(
                "*",
                relative_change(current, previous),
                format_percent_change(current, previous),
            )
        )
        == expected
    )
