"""Schema definitions for the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Grouping keys for the ``by`` parameter of jobs and reports: one history per listener, or one for all rows.
PER_LISTENER = ("listener_id",)
SINGLE_ACCOUNT = ()

_STRING = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DATE, _INSTANT = DateType(), TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "feed_pages": _schema(
        page_id=_BIGINT, listener_id=_BIGINT, fetched_at=_INSTANT, body=_STRING
    ),
    "artists": _schema(artist_id=_STRING, artist_name=_STRING),
    "albums": _schema(
        album_id=_STRING,
        album_name=_STRING,
        album_type=_STRING,
        album_release_date=_DATE,
        album_release_date_precision=_STRING,
        artist_id=_STRING,
    ),
    "tracks": _schema(
        track_id=_STRING,
        track_name=_STRING,
        album_id=_STRING,
        duration_ms=_BIGINT,
        popularity=_INT,
    ),
    "plays": _schema(listener_id=_BIGINT, played_at=_INSTANT, track_id=_STRING),
    "listeners": _schema(listener_id=_BIGINT, time_zone=_STRING),
    "report_requests": _schema(
        request_id=_BIGINT,
        listener_id=_BIGINT,
        requested_on=_DATE,
        start_date=_DATE,
        end_date=_DATE,
    ),
    "etl_logs": _schema(
        listener_id=_BIGINT,
        table_name=_STRING,
        status=_STRING,
        row_count=_BIGINT,
        message=_STRING,
        created_at=_INSTANT,
    ),
    "refresh_logs": _schema(
        status=_STRING,
        message=_STRING,
        rows_affected=_BIGINT,
        runtime_seconds=DoubleType(),
    ),
}
SCHEMAS |= {"rare_polls": SCHEMAS["feed_pages"], "history_exports": SCHEMAS["plays"]}


def declared_schema(table_name: str, by: Sequence[str] = PER_LISTENER) -> StructType:
    """Return the schema for a new table, omitting ``listener_id`` in single-account mode."""
    return StructType(
        [f for f in SCHEMAS[table_name] if f.name in by or f.name not in PER_LISTENER]
    )


def history_key_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the key columns that identify a listening history in a DataFrame of plays."""
    return tuple(name for name in PER_LISTENER if name in df.columns)
