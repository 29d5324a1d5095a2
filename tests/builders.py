"""Builders for small test tables and feed pages. All names and ids in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail.schemas import SCHEMAS


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def naive_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string as a timezone-naive datetime."""
    return datetime.fromisoformat(text)


def item(
    played_at: str | datetime | None, track_id: str | None = "t1", **overrides: Any
) -> dict[str, Any]:
    """Build a feed item. ``overrides`` replace the default track fields."""
    track = {
        "id": track_id,
        "name": f"Track {track_id}",
        "duration_ms": 60_000,
        "popularity": 50,
        "artists": [artist("a1")],
        "album": album("b1"),
    }
    played_at_str = (
        played_at.isoformat() if isinstance(played_at, datetime) else played_at
    )
    return {"played_at": played_at_str, "track": {**track, **overrides}}


def artist(artist_id: str | None, **overrides: Any) -> dict[str, Any]:
    """Build an artist payload in the feed's format."""
    return {"id": artist_id, "name": f"Artist {artist_id}", **overrides}


def album(album_id: str | None, **overrides: Any) -> dict[str, Any]:
    """Build an album payload in the feed's format."""
    defaults = {
        "album_type": "album",
        "release_date": "2020-05-17",
        "release_date_precision": "day",
    }
    return {"id": album_id, "name": f"Album {album_id}", **defaults, **overrides}


def page(
    page_id: int,
    content: Sequence[Any] | str | None,
    listener_id: int = 1,
    fetched_at: datetime | None = None,
) -> tuple:
    """Build a ``feed_pages`` row from a list of items or a raw body string."""
    body = (
        content
        if content is None or isinstance(content, str)
        else json.dumps({"items": content})
    )
    return page_id, listener_id, fetched_at or utc("2024-01-08"), body


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence[Any]]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a table name or a DDL string."""
    struct = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def write_parquet_file(
    path: Path, table_name: str, rows: Iterable[Sequence[Any]]
) -> None:
    """Write rows to a single Parquet file, using the schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(output_dir: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write every table to a directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first. Timestamps are returned in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
