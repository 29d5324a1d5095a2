"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the DataFrame and query have the same schema and rows, including duplicates; return the row count."""
    actual = result_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", actual)
        connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
        schemas = {
            table_name: [
                row[:2]
                for row in connection.execute(f"DESCRIBE {table_name}").fetchall()
            ]
            for table_name in ("actual", "expected")
        }
        assert schemas["actual"] == schemas["expected"], schemas
        extra = connection.execute(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
        ).fetchall()
        missing = connection.execute(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
        ).fetchall()
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    return actual.num_rows
