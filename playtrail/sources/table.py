"""Versioned Parquet tables with atomic commits.

Spark writes each batch to a new directory under ``data``. A small numbered manifest under ``_versions``
then lists the directories (parts) that make up the table. Readers follow the latest manifest, so they
never see a failed or in-progress write, and neither appends nor upserts rewrite existing rows.
Data files and manifests are never modified or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import pairwise
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playtrail.operators.merge import first_per_key, overwrite_rows
from playtrail.session import session_settings
from playtrail.sources.files import Location
from playtrail.sources.scratch import write_parquet

# Metadata that a writer commits atomically with its rows, such as its progress.
CommitMetadata = Mapping[str, Any]

# Number of small writes that may accumulate before a job compacts them, unless another compaction runs first.
MAX_UNCOMPACTED_UPDATES = 64

# Spark's default codec (Snappy) only removes repeated sequences, so it barely compresses IDs, names and timestamps.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
_MONTH_PARTITION_COLUMN = "year_month"
# Ordering column stored with upserted rows; newer updates have smaller values.
_UPDATE_AGE_FIELD = StructField("update_age", LongType())


class MissingTableError(FileNotFoundError):
    """A table was read before it was created."""


class WriteConflictError(RuntimeError):
    """A concurrent writer committed first. This write was not committed, and the job can be retried."""


class HistoryUnavailableError(LookupError):
    """The changes since an earlier version are no longer available, so derived data must be rebuilt."""


class Part(NamedTuple):
    """A data directory and its ``YYYY-MM`` partition, if known.

    Rows in an update part supersede all earlier rows with the same keys.
    """

    path: str
    month: str | None = None
    is_update: bool = False

    def may_hold(self, months: Collection[str]) -> bool:
        """Return whether the part may contain rows from any of the given months."""
        return self.month is None or self.month in months


@dataclass(frozen=True)
class Version:
    """A table snapshot. A compaction has the same rows as the previous version, in different files."""

    number: int = 0
    schema: StructType | None = None
    parts: tuple[Part, ...] = ()
    notes: CommitMetadata = field(default_factory=dict)
    is_compaction: bool = False
    keys: tuple[str, ...] = ()

    @property
    def updates(self) -> list[Part]:
        """The update parts that have not been compacted yet."""
        return [part for part in self.parts if part.is_update]

    def extends(self, earlier_version: Version) -> bool:
        """Return whether all changes since ``earlier_version`` were appends."""
        return set(self.updates) <= set(earlier_version.parts) <= set(self.parts)

    def parts_outside(self, months: Collection[str]) -> list[Part]:
        """Return the parts known to contain no rows from the given months."""
        return [part for part in self.parts if not part.may_hold(months)]


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    schema: StructType
    parts: tuple[Part, ...] = ()
    row_count: int = 0
    is_compaction: bool = False
    keys: tuple[str, ...] = ()


def month_name(day: date) -> str:
    """Return the ``YYYY-MM`` partition value for a date."""
    return day.isoformat()[:7]


class Table:
    """A versioned table in a directory. Reads and appends may run concurrently; other writes must run serially."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def current(self) -> Version:
        """Return the latest version; its number is 0 if the table does not exist."""
        number = self._recent_number()
        while self._version_file(number + 1).exists():
            number += 1
        return self.version(number) if number else Version()

    def version(self, number: int) -> Version:
        """Load the version with the given number from its manifest."""
        manifest = json.loads(self._version_file(number).read_text())
        schema = StructType.fromJson(manifest["schema"])
        parts = tuple(Part(*part) for part in manifest["parts"])
        return Version(
            number,
            schema,
            parts,
            manifest["notes"],
            manifest["is_compaction"],
            tuple(manifest.get("keys", ())),
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.current().number > 0

    def read(
        self, version: Version | None = None, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, by default the latest. Later writes do not affect the result.

        With ``months``, partitions for other months are pruned before file listing.
        """
        version = version or self.current()
        return self.read_parts(
            version,
            [part for part in version.parts if months is None or part.may_hold(months)],
        )

    def read_added(self, since: Version, until: Version | None = None) -> DataFrame:
        """Read the rows appended after ``since``, up to ``until`` or the latest version, even across compactions.

        Raises ``HistoryUnavailableError`` if existing rows were modified or the required files have been deleted.
        """
        until = until or self.current()
        intermediate_versions = (
            []
            if until.extends(since)
            else map(self.version, range(since.number + 1, until.number))
        )
        added_parts: list[Part] = []
        for before, after in pairwise([since, *intermediate_versions, until]):
            if after.extends(before):
                added_parts += sorted(set(after.parts) - set(before.parts))
            elif not after.is_compaction:
                raise HistoryUnavailableError(
                    f"version {after.number} of {self.path} replaced earlier rows"
                )
        self.require_files(added_parts)
        return self.read_parts(until, added_parts)

    def require_files(self, parts: Iterable[Part]) -> None:
        """Raise ``HistoryUnavailableError`` if any of these parts outside the latest version has been deleted."""
        for part in set(parts) - set(self.current().parts):
            if not Location(self.spark, self._locate(part)).exists():
                raise HistoryUnavailableError(f"{self._locate(part)} no longer exists")

    def read_parts(self, version: Version, parts: Iterable[Part]) -> DataFrame:
        """Read the given parts of a version, merging any updates on read."""
        if version.schema is None:
            raise MissingTableError(f"there is no table at {self.path}")
        parts = list(parts)
        base_df = self._scan(
            version.schema, [part for part in parts if not part.is_update]
        )
        if update_parts := [part for part in parts if part.is_update]:
            latest_updates = first_per_key(
                self._scan(
                    StructType([*version.schema, _UPDATE_AGE_FIELD]), update_parts
                ),
                version.keys,
                [_UPDATE_AGE_FIELD.name],
            )
            return overwrite_rows(
                base_df, latest_updates.drop(_UPDATE_AGE_FIELD.name), version.keys
            ).select(*version.schema.names)
        return base_df

    def _scan(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return self.spark.read.schema(schema).parquet(
            *map(self._locate, parts), recursiveFileLookup=True
        )

    def stage(
        self,
        df: DataFrame,
        date_col: Column | None = None,
        sort_by: Iterable[Column | str] = (),
        in_given_order: bool = False,
    ) -> StagedWrite:
        """Write rows without committing them, partitioned by the month of ``date_col`` if given.

        Each task sorts its rows by month and ``sort_by``, unless ``in_given_order`` is set.
        """
        batch_dir = f"data/{uuid4().hex}"
        partition_cols = (
            {}
            if date_col is None
            else {
                _MONTH_PARTITION_COLUMN: F.substring_index(
                    date_col.cast("string"), "-", 2
                )
            }
        )
        unsorted_df = df.withColumns(partition_cols)
        sort_cols = [] if in_given_order else [*partition_cols, *sort_by]
        output_df = (
            unsorted_df.sortWithinPartitions(*sort_cols) if sort_cols else unsorted_df
        )
        with session_settings(df.sparkSession, _COMPRESSION_SETTINGS):
            row_count = write_parquet(
                output_df,
                f"{self.path}/{batch_dir}",
                list(partition_cols),
                count=F.count("*"),
            )["count"]
        if date_col is None:
            return StagedWrite(
                df.schema, (Part(batch_dir),) if row_count else (), row_count
            )
        partition_dirs = Location(
            self.spark, f"{self.path}/{batch_dir}/{_MONTH_PARTITION_COLUMN}=*"
        ).matching_names()
        return StagedWrite(
            df.schema,
            tuple(
                Part(f"{batch_dir}/{name}", name.split("=")[1])
                for name in partition_dirs
            ),
            row_count,
        )

    def stage_update(
        self,
        df: DataFrame,
        keys: Sequence[str],
        base: Version,
        date_col: Column | None = None,
    ) -> StagedWrite:
        """Stage an upsert of one row per new or changed key. Keys must be non-null and stay in their month partition."""
        staged = self.stage(
            conform_to_schema(df, base.schema).withColumn(
                _UPDATE_AGE_FIELD.name, F.lit(-base.number).cast("long")
            ),
            date_col,
        )
        parts = tuple(part._replace(is_update=True) for part in staged.parts)
        return StagedWrite(base.schema, parts, staged.row_count, keys=tuple(keys))

    def fold_updates(self, date_col: Column | None = None, at_least: int = 1) -> None:
        """Compact the updated months, or a whole unpartitioned table, once ``at_least`` update parts have accumulated."""
        base = self.current()
        if len(base.updates) >= at_least:
            months = {part.month for part in base.updates}
            staged = self.stage(self.read(base, months).hint("rebalance"), date_col)
            self.publish(
                replace(staged, is_compaction=True), base, base.parts_outside(months)
            )

    def publish(
        self,
        staged: StagedWrite,
        base: Version,
        retained_parts: Iterable[Part] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically commit the staged data and the retained parts of ``base`` as the next version."""
        manifest = {
            "schema": staged.schema.jsonValue(),
            "parts": [*retained_parts, *staged.parts],
            "notes": {**base.notes, **(notes or {})},
            "is_compaction": staged.is_compaction,
            "keys": staged.keys or base.keys,
        }
        try:
            self._version_file(base.number + 1).publish_text(json.dumps(manifest))
        except FileExistsError as error:
            raise WriteConflictError(
                f"{self.path} was changed by another writer"
            ) from error
        with suppress(Py4JJavaError):
            self._pointer().write_text(str(base.number + 1))

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> int:
        """Append rows, conformed to any existing schema, retrying on write conflicts. Returns the row count."""
        schema = self.current().schema
        staged = self.stage(conform_to_schema(df, schema) if schema else df)
        while True:
            base = self.current()
            with suppress(WriteConflictError):
                self.publish(staged, base, base.parts, notes)
                return staged.row_count

    def replace(
        self,
        df: DataFrame,
        date_col: Column | None = None,
        notes: CommitMetadata | None = None,
        sort_by: Sequence[str] = (),
    ) -> int:
        """Create or fully overwrite the table. Returns the row count."""
        base = self.current()
        staged = self.stage(df, date_col, sort_by)
        self.publish(staged, base, notes=notes)
        return staged.row_count

    def rewrite_months(
        self,
        months: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        date_col: Column,
        notes: CommitMetadata | None = None,
        sort_by: Sequence[str] = (),
    ) -> int:
        """Overwrite the given month partitions, and any unpartitioned data, by applying ``transform`` to their rows.

        Other partitions are neither read nor written. Returns the number of rows written.
        """
        base = self.current()
        staged = self.stage(
            conform_to_schema(transform(self.read(base, months)), base.schema),
            date_col,
            sort_by,
        )
        self.publish(staged, base, base.parts_outside(months), notes)
        return staged.row_count

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(StagedWrite(schema), Version())

    def create_from(self, parquet_path: str) -> None:
        """Create the table as a shallow clone of plain Parquet data, inferring the schema from it.

        The clone references the source files. Writes go to this table's own directory and never modify them.
        """
        if self.exists():
            raise FileExistsError(f"there is already a table at {self.path}")
        schema = self.spark.read.parquet(parquet_path).schema
        self.publish(
            StagedWrite(schema, (Part(Location(self.spark, parquet_path).uri()),)),
            Version(),
        )

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or failed writes. They are safe to delete while no job uses the table."""
        referenced_dirs = {
            part.path.split("/")[1]
            for part in self.current().parts
            if part.path.startswith("data/")
        }
        existing_dirs = Location(self.spark, f"{self.path}/data/*").matching_names()
        return [
            f"{self.path}/data/{name}"
            for name in existing_dirs
            if name not in referenced_dirs
        ]

    def _locate(self, part: Part) -> str:
        return (
            f"{self.path}/{part.path}" if part.path.startswith("data/") else part.path
        )

    def _pointer(self) -> Location:
        return Location(self.spark, f"{self.path}/_versions/latest")

    def _recent_number(self) -> int:
        """Return a lower bound for the latest version number. The pointer may be stale, missing or partially written."""
        pointer = self._pointer()
        with suppress(Py4JJavaError, ValueError):
            return int(pointer.read_text()) if pointer.exists() else 0
        manifest_name = Location(
            self.spark, f"{self.path}/_versions/*.json"
        ).last_matching_name()
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{number:012d}.json")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (F.col(f.name) if f.name in existing_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )
