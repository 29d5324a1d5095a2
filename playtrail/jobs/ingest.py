"""Ingest job that loads landed feed pages into the artist, album, track and play tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playtrail.functions.clock import timestamp_literal
from playtrail.jobs.audit import (
    FAILURE,
    SKIP,
    START,
    SUCCESS,
    RUN_LEVEL_SCOPE,
    LoadAudit,
    format_error,
)
from playtrail.jobs.recent import read_recent_play_keys
from playtrail.operators.merge import rows_to_insert, upsert
from playtrail.plans.cursors import (
    DEFAULT_CURSOR_POLICY,
    CursorRule,
    is_after_cursor,
    filter_played_between,
    time_bounds,
    with_cursor,
)
from playtrail.plans.feed import (
    FEED_ORDER,
    ITEM_COLUMNS,
    Feed,
    is_rejected_page,
    parse_feed,
)
from playtrail.plans.normalize import LOAD_ORDER, table_specs
from playtrail.schemas import PER_LISTENER, declared_schema
from playtrail.session import run_concurrently
from playtrail.sources.landing import read_pages
from playtrail.sources.scratch import ScratchDir
from playtrail.sources.table import (
    MAX_UNCOMPACTED_UPDATES,
    CommitMetadata,
    StagedWrite,
    Version,
    conform_to_schema,
)
from playtrail.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine"


class BadPagesError(ValueError):
    """Raised before any data is written if invalid pages cannot be quarantined or strict mode is enabled."""


@dataclass(frozen=True)
class ValidatedFeed:
    """A parsed and materialized feed, with the counts that determine a run's next steps."""

    feed: Feed
    item_count: int
    bad_page_count: int


def validate_pages(
    warehouse: Warehouse,
    pages: DataFrame | str,
    scratch: ScratchDir,
    strict: bool = False,
    by: Sequence[str] = PER_LISTENER,
) -> ValidatedFeed:
    """Parse pages from a DataFrame or landing folder and quarantine the invalid ones.

    Each invalid page is appended to the ``quarantine`` table once, with its raw body and rejection reason.
    With ``strict``, an invalid page raises ``BadPagesError`` instead.
    """
    pages_df = (
        pages
        if isinstance(pages, DataFrame)
        else read_pages(warehouse.spark, str(pages))
    )
    parsed_df, metrics = scratch.keep_and_measure(
        parse_feed(pages_df).with_item_columns(*ITEM_COLUMNS).rows,
        item_count=F.count("item_pos"),
        bad_page_count=F.count_if(is_rejected_page()),
        unlabelled=F.count_if(F.exists(F.array("page_id", *by), F.isnull)),
    )
    if metrics.pop("unlabelled"):
        raise BadPagesError(
            f"every landed page must have its {' and '.join(['page_id', *by])}"
        )
    validated = ValidatedFeed(Feed(parsed_df), **metrics)
    if validated.bad_page_count and strict:
        raise BadPagesError(
            f"{validated.bad_page_count} of the landed pages cannot be loaded"
        )
    if validated.bad_page_count:
        quarantine = warehouse.table(QUARANTINE_TABLE)
        bad_pages = validated.feed.bad_pages
        if quarantine.exists():
            bad_pages = bad_pages.join(
                quarantine.read(), ["page_id", "fetched_at"], "left_anti"
            )
        quarantine.append(bad_pages)
    return validated


class IngestRun:
    """State and steps of a single ingest run. Create one with ``ingest_run``."""

    def __init__(
        self,
        warehouse: Warehouse,
        by: Sequence[str],
        audit: LoadAudit,
        scratch: ScratchDir,
    ):
        self.row_counts: dict[str, int] = {}
        self._warehouse = warehouse
        self._by = by
        self._audit = audit
        self._scratch = scratch
        self._rules = table_specs(by)
        self._bases: dict[str, Version] = {}

    def check(self, pages: DataFrame | str, strict: bool = False) -> ValidatedFeed:
        """Parse the pages and quarantine the invalid ones; see ``validate_pages``."""
        return validate_pages(self._warehouse, pages, self._scratch, strict, self._by)

    def open_tables(
        self, table_names: Sequence[str] = LOAD_ORDER, overwrite: bool = True
    ) -> None:
        """Create any missing tables and pin the base versions for this run.

        If ``overwrite`` is false, the run is insert-only and does not update even existing tracks.
        """
        for name in sorted(table_names, key=LOAD_ORDER.index):
            table = self._warehouse.table(name)
            with self._logging_failure(name):
                table.create_if_missing(declared_schema(name, self._by))
                if self._rules[name].overwritten:
                    table.fold_updates(at_least=MAX_UNCOMPACTED_UPDATES)
            if not overwrite:
                self._rules[name] = replace(self._rules[name], overwritten=())
            self._bases[name] = table.current()
        if "plays" in self._bases and (
            "listener_id" in self._bases["plays"].schema.names
        ) != bool(self._by):
            raise ValueError(
                "the stored plays and this run differ in whether there is a history per listener"
            )

    def recent_plays(self, rule: CursorRule) -> DataFrame:
        """Return the most recent play keys of each stored history."""
        return read_recent_play_keys(
            self._warehouse.table("plays"), self._bases["plays"], rule, self._by
        )

    def load(
        self,
        items: DataFrame,
        known_plays: DataFrame | None = None,
        commit_metadata: CommitMetadata | None = None,
    ) -> None:
        """Merge items into the open tables.

        Writes are staged concurrently and then committed sequentially, with plays last. The first
        failure aborts the run, leaving that table and all later ones unchanged.
        ``known_plays`` must contain every existing key that an item could duplicate. If it is omitted,
        the existing plays in the items' time range are read instead.
        """
        items, time_range = self._scratch.keep_and_measure(items, **time_bounds())
        if time_range["first"] is None:
            for name in self._bases:
                self._record(name, SKIP, 0, "no item to load")
            return

        def read_existing(name: str) -> DataFrame:
            if name == "plays" and known_plays is not None:
                return filter_played_between(known_plays, **time_range)
            df = self._warehouse.table(name).read(self._bases[name])
            return filter_played_between(df, **time_range) if name == "plays" else df

        tasks = {
            name: partial(self._stage, name, items, read_existing(name))
            for name in self._bases
        }
        for name, future in run_concurrently(self._warehouse.spark, tasks).items():
            base_version = self._bases[name]
            with self._logging_failure(name):
                staged, row_count = future.result()
                self._warehouse.table(name).publish(
                    staged, base_version, base_version.parts, commit_metadata
                )
            self._record(
                name,
                SUCCESS,
                row_count,
                "rows written" if row_count else "every key was stored already",
            )

    def _stage(
        self, name: str, items: DataFrame, existing_df: DataFrame
    ) -> tuple[StagedWrite, int]:
        """Stage new or changed rows. The returned count covers inserted keys, plus matched keys for an upsert."""
        table = self._warehouse.table(name)
        spec = self._rules[name]
        base_version = self._bases[name]
        batch_df = items.select(*spec.columns, *FEED_ORDER)
        # The semi join lets Spark broadcast a small batch's keys and avoid shuffling the rest of the table.
        matched_df = existing_df.join(batch_df, list(spec.keys), "left_semi")
        if not spec.overwritten:
            staged = table.stage(
                conform_to_schema(
                    rows_to_insert(matched_df, batch_df, spec.keys, FEED_ORDER),
                    base_version.schema,
                )
            )
            return staged, staged.row_count
        observation = Observation()
        merged_df = upsert(
            matched_df, batch_df, spec.keys, spec.overwritten, FEED_ORDER
        )
        changed_df = merged_df.observe(observation, F.count("*").alias("keys")).filter(
            "merge_action != 'matched'"
        )
        return (
            table.stage_update(changed_df, spec.keys, base_version),
            observation.get["keys"],
        )

    @contextmanager
    def _logging_failure(self, name: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self._record(name, FAILURE, 0, format_error(error))
            raise

    def _record(self, name: str, status: str, row_count: int, message: str) -> None:
        self.row_counts[name] = row_count
        self._audit.note(name, status, row_count, message)


@contextmanager
def ingest_run(
    warehouse: Warehouse, by: Sequence[str] = PER_LISTENER
) -> Iterator[IngestRun]:
    """Yield an ``IngestRun``, recording its start and outcome in the audit log. Errors are logged and re-raised."""
    audit = LoadAudit(warehouse, by)
    audit.note(RUN_LEVEL_SCOPE, START, 0, "run opened")
    audit.flush()
    try:
        with ScratchDir(warehouse.spark) as scratch:
            run = IngestRun(warehouse, by, audit, scratch)
            yield run
    except Exception as error:
        audit.note(RUN_LEVEL_SCOPE, FAILURE, 0, format_error(error))
        raise
    else:
        audit.note(
            RUN_LEVEL_SCOPE, SUCCESS, run.row_counts.get("plays", 0), "run closed"
        )
    finally:
        audit.flush()


def ingest(
    warehouse: Warehouse,
    pages: DataFrame | str,
    *,
    now: datetime | None = None,
    rule: CursorRule = DEFAULT_CURSOR_POLICY,
    cursor: datetime | None = None,
    by: Sequence[str] = PER_LISTENER,
    strict: bool = False,
) -> dict[str, int]:
    """Incrementally load items newer than their history's cursor and return the audited row count per table.

    ``pages`` is a landing folder or a DataFrame of its rows. Cursors are derived from the existing plays
    using ``rule``, unless a global ``cursor`` is given. Reruns never insert duplicate keys, even after a failure.
    """
    with ingest_run(warehouse, by) as run:
        validated = run.check(pages, strict)
        run.open_tables()
        if validated.item_count and cursor is not None:
            run.load(
                validated.feed.items.filter(
                    F.col("played_at") > timestamp_literal(cursor)
                )
            )
        elif validated.item_count:
            recent_keys = run.recent_plays(rule)
            items = with_cursor(
                validated.feed.items,
                recent_keys,
                now or datetime.now(timezone.utc),
                rule,
                by,
            )
            run.load(
                items.filter(is_after_cursor()).drop("cursor"), known_plays=recent_keys
            )
    return run.row_counts


def backfill(
    warehouse: Warehouse,
    pages: DataFrame | str | ValidatedFeed,
    *,
    tables: Sequence[str] = LOAD_ORDER,
    by: Sequence[str] = PER_LISTENER,
    strict: bool = False,
) -> dict[str, int]:
    """Load all items into ``tables`` regardless of age, for an initial load or to recover late-arriving plays."""
    with ingest_run(warehouse, by) as run:
        validated = (
            pages if isinstance(pages, ValidatedFeed) else run.check(pages, strict)
        )
        run.open_tables(tables)
        run.load(validated.feed.items)
    return run.row_counts
