"""The warehouse: a directory of tables, and the only state shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtrail.schemas import SCHEMAS
from playtrail.session import run_concurrently
from playtrail.sources.table import Table

_COMPANION_VERSIONS_KEY = "written with"


class Warehouse:
    """A collection of versioned tables under one root directory, each in a subdirectory named after it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table with its stored schema. Raises ``MissingTableError`` if it is missing."""
        return self.table(name).read()

    def replace_tables(self, dfs_by_table: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several tables concurrently and return their row counts. None is committed until all are staged.

        The first table is committed last and records the versions of the others for ``read_together``.
        """
        stage_actions = {
            name: partial(self.table(name).stage, df)
            for name, df in dfs_by_table.items()
        }
        staged_writes = {
            name: future.result()
            for name, future in run_concurrently(self.spark, stage_actions).items()
        }
        base_versions = {name: self.table(name).current() for name in staged_writes}
        primary_name, *companion_names = staged_writes
        for name in companion_names:
            self.table(name).publish(staged_writes[name], base_versions[name])
        companion_versions = {
            name: base_versions[name].number + 1 for name in companion_names
        }
        self.table(primary_name).publish(
            staged_writes[primary_name],
            base_versions[primary_name],
            notes={_COMPANION_VERSIONS_KEY: companion_versions},
        )
        return {name: staged.row_count for name, staged in staged_writes.items()}

    def read_together(self, primary_name: str) -> dict[str, DataFrame]:
        """Read a consistent snapshot of a table and its companions from one completed ``replace_tables`` call."""
        primary_version = self.table(primary_name).current()
        companion_versions = {
            name: self.table(name).version(n)
            for name, n in primary_version.notes.get(
                _COMPANION_VERSIONS_KEY, {}
            ).items()
        }
        return {
            name: self.table(name).read(version)
            for name, version in {
                primary_name: primary_version,
                **companion_versions,
            }.items()
        }

    def import_tables(self, folder: str, names: Iterable[str]) -> None:
        """Create tables as shallow clones of the ``<name>.parquet`` exports in ``folder``."""
        import_actions = {
            name: partial(self.table(name).create_from, f"{folder}/{name}.parquet")
            for name in names
        }
        for future in run_concurrently(self.spark, import_actions).values():
            future.result()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the warehouse at ``folder``, falling back to the ``<name>.parquet`` export there."""
    table = Warehouse(spark, folder).table(name)
    version = table.current()
    if version.number:
        return table.read(version)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{table.path}.parquet")
