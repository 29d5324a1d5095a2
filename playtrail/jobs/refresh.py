"""Jobs that refresh derived tables. Readers see the last committed version until a refresh completes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, month_start
from playtrail.jobs.audit import run_audited_refresh
from playtrail.operators.joins import lookup
from playtrail.operators.time_ranges import MONTHS_PER_RANGE
from playtrail.plans.catalog import DETAIL_COLUMNS, Catalog
from playtrail.plans.fact import (
    pack_track_details,
    changed_tracks,
    build_range_partitioned_fact,
    local_plays,
    patch_fact,
)
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.plans.periods import Period
from playtrail.schemas import history_key_columns
from playtrail.session import session_settings, scale_tasks_for
from playtrail.sources.scratch import ScratchDir
from playtrail.sources.table import (
    HistoryUnavailableError,
    CommitMetadata,
    Part,
    Table,
    Version,
    month_name,
)
from playtrail.sources.warehouse import Warehouse

FACT_TABLE = "play_facts"

# Incremental updates store each row's change type and version in the data files. These columns are hidden from readers.
_CHANGE_TRACKING_SCHEMA = StructType(
    [StructField("change_type", StringType()), StructField("changed_in", LongType())]
)
# Each task writes the few months in its time range concurrently, because sorting its wide rows by month would spill.
# Spark falls back to sorting as soon as this many files are open.
_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": str(MONTHS_PER_RANGE + 1)}


def refresh_table(
    warehouse: Warehouse, name: str, query: str | Callable[[Warehouse], DataFrame]
) -> int:
    """Create or replace a table with the result of a query and return its row count.

    ``query`` is either a function that takes the warehouse or a Spark SQL string with table names in braces,
    such as ``SELECT count(*) AS plays FROM {plays}``.
    """

    def write() -> int:
        if callable(query):
            return warehouse.table(name).replace(query(warehouse))
        tables = {
            field: warehouse.read(field)
            for _, field, _, _ in Formatter().parse(query)
            if field
        }
        return warehouse.table(name).replace(warehouse.spark.sql(query, **tables))

    return run_audited_refresh(warehouse, name, write)


def refresh_fact(
    warehouse: Warehouse, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> int:
    """Rebuild the fact table from the four source tables, partitioned by local month, and return its row count."""
    return run_audited_refresh(
        warehouse, FACT_TABLE, lambda: _rebuild_fact(warehouse, offset_hours)
    )


def filter_fact(
    table: Table, base_version: Version, filter_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the fact table with the rows ``filter_fn`` retains. It can filter on history key, play time or track id."""
    fact = _read_with_change_tracking(table, base_version)
    details = fact.filter("track_id IS NOT NULL").select(*DETAIL_COLUMNS).distinct()
    plays = filter_fn(
        fact.select(
            *history_key_columns(fact),
            "played_at",
            "track_id",
            *_CHANGE_TRACKING_SCHEMA.names,
        )
    )
    with scale_tasks_for(fact):
        track_count = fact.agg(F.approx_count_distinct("track_id")).first()[0]
        filtered_fact = build_range_partitioned_fact(
            plays, pack_track_details(details), track_count
        )
        _write_fact(table, base_version, filtered_fact.select(*fact.columns))


def _write_fact(
    table: Table,
    base_version: Version,
    fact: DataFrame,
    metadata: CommitMetadata | None = None,
    retained_parts: Iterable[Part] = (),
) -> int:
    """Write ``build_range_partitioned_fact`` output by month, so date filters can prune files by month and range."""
    with session_settings(table.spark, _WRITER_CONF):
        staged = table.stage(fact, month_start("played_at"), in_given_order=True)
    table.publish(
        replace(staged, schema=fact.drop(*_CHANGE_TRACKING_SCHEMA.names).schema),
        base_version,
        retained_parts,
        metadata,
    )
    return staged.row_count


def _read_with_change_tracking(table: Table, version: Version) -> DataFrame:
    return table.read(
        replace(version, schema=StructType([*version.schema, *_CHANGE_TRACKING_SCHEMA]))
    )


def _rebuild_fact(warehouse: Warehouse, offset_hours: float) -> int:
    table = warehouse.table(FACT_TABLE)
    sources = _SourceSnapshots(warehouse)
    base_version = table.current()
    plays = sources.read("plays")
    catalog = Catalog.read(sources.read)
    with scale_tasks_for(plays):
        localized_plays = local_plays(plays, offset_hours)
        details = pack_track_details(catalog.details())
        fact = build_range_partitioned_fact(
            localized_plays, details, catalog.tracks.count()
        )
        return _write_fact(table, base_version, fact, sources.notes(offset_hours))


def update_fact(
    warehouse: Warehouse, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> int:
    """Incrementally update the fact table to match a full rebuild and return the number of changed rows.

    Affected month partitions are read, patched and written once, and a second update finds no changes.
    Falls back to a full rebuild if no fact table exists for this offset, if plays were modified rather
    than appended, or if the earlier data files are no longer available.
    """

    def write() -> int:
        try:
            return _merge_changes(warehouse, offset_hours)
        except HistoryUnavailableError:
            return _rebuild_fact(warehouse, offset_hours)

    return run_audited_refresh(warehouse, FACT_TABLE, write)


def _merge_changes(warehouse: Warehouse, offset_hours: float) -> int:
    table = warehouse.table(FACT_TABLE)
    base_version = table.current()
    if base_version.notes.get("offset_hours") != offset_hours:
        raise HistoryUnavailableError(
            f"there is no fact with an offset of {offset_hours} hours"
        )
    sources = _SourceSnapshots(warehouse)
    new_plays, track_changes = sources.changes_since(
        _SourceSnapshots(warehouse, base_version.notes["sources"])
    )
    plays = sources.read("plays")
    month = month_start("played_at").alias("month")
    with scale_tasks_for(plays), ScratchDir(warehouse.spark) as scratch:
        track_changes = scratch.keep(track_changes)
        new_track_plays = lookup(
            plays,
            scratch.keep(track_changes.filter("was_missing")),
            ["track_id"],
            "left_semi",
        )
        existing_plays = new_track_plays.join(
            new_plays, [*history_key_columns(new_plays), "played_at"], "left_anti"
        )
        backfill_plays, new_plays = scratch.keep(
            local_plays(existing_plays, offset_hours)
        ), local_plays(new_plays, offset_hours)
        update_counts = lookup(
            table.read(base_version).groupBy(month, "track_id").count(),
            track_changes,
            ["track_id"],
            "left_semi",
        )
        change_counts = update_counts.drop("track_id").union(
            backfill_plays.union(new_plays).groupBy(month).count()
        )
        counts_by_month = dict(change_counts.groupBy("month").sum("count").collect())

        months = set(map(month_name, counts_by_month))
        next_version = base_version.number + 1
        merged = patch_fact(
            table.read(base_version, months),
            Catalog.read(sources.read),
            track_changes,
            backfill_plays,
            new_plays,
        )
        versioned = merged.withColumn(
            "changed_in",
            F.when(F.isnotnull("change_type"), F.lit(next_version).cast("long")),
        )
        _write_fact(
            table,
            base_version,
            versioned,
            sources.notes(offset_hours, next_version),
            base_version.parts_outside(months),
        )
    return sum(counts_by_month.values())


def read_fact_changes(warehouse: Warehouse) -> DataFrame:
    """Return the fact rows changed by the last update, with ``change_type`` set to ``insert`` or ``update``.

    After a full rebuild, every row is reported as an insert.
    """
    table = warehouse.table(FACT_TABLE)
    version = table.current()
    if not (updated_in := version.notes.get("updated_in")):
        return table.read(version).withColumn("change_type", F.lit("insert"))
    return (
        _read_with_change_tracking(table, version)
        .filter(F.col("changed_in") == updated_in)
        .drop("changed_in")
    )


def read_fact(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Read the fact table. If ``period`` is given, filter to it and scan only its month partitions."""
    if period is None:
        return warehouse.read(FACT_TABLE)
    months = {month_name(day) for day in period.month_starts()}
    return warehouse.table(FACT_TABLE).read(months=months).filter(period.holds_clock())


class _SourceSnapshots:
    """Pinned versions of the four source tables, defaulting to the latest."""

    def __init__(
        self, warehouse: Warehouse, version_numbers: Mapping[str, int] | None = None
    ):
        self._tables = {name: warehouse.table(name) for name in LOAD_ORDER}
        self.versions: dict[str, Version] = {
            name: (
                table.version(version_numbers[name])
                if version_numbers
                else table.current()
            )
            for name, table in self._tables.items()
        }

    def read(self, name: str) -> DataFrame:
        self._tables[name].require_files(self.versions[name].parts)
        return self._tables[name].read(self.versions[name])

    def changes_since(self, previous: _SourceSnapshots) -> tuple[DataFrame, DataFrame]:
        """Return the plays appended since ``previous`` and the ``changed_tracks`` between the two snapshots."""
        new_plays = self._tables["plays"].read_added(
            previous.versions["plays"], self.versions["plays"]
        )
        return new_plays, changed_tracks(
            Catalog.read(previous.read), Catalog.read(self.read)
        )

    def numbers(self) -> dict[str, int]:
        return {name: version.number for name, version in self.versions.items()}

    def notes(
        self, offset_hours: float, updated_in: int | None = None
    ) -> CommitMetadata:
        return {
            "sources": self.numbers(),
            "offset_hours": offset_hours,
            "updated_in": updated_in,
        }
