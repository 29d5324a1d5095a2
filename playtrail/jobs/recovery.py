"""Recovery jobs that backfill plays missed during ingestion. Both are audited, and reruns insert no duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.jobs.ingest import QUARANTINE_TABLE, ingest_run
from playtrail.plans.cursors import (
    DEFAULT_CURSOR_POLICY,
    PLAY_KEY,
    CursorRule,
    items_after_page_cursors,
    filter_played_between,
    time_bounds,
)
from playtrail.plans.feed import FEED_ORDER, ITEM_COLUMNS, rejected_items
from playtrail.plans.recovery import (
    ITEM_ERRORS,
    EXPORT_ONLY_FINDINGS,
    reconcile_with_exports,
    classify_rejected_items,
)
from playtrail.sources.scratch import ScratchDir, materialize
from playtrail.sources.warehouse import Warehouse

QUARANTINED_ITEMS_TABLE = "quarantined_items"


def recover_quarantined_items(
    warehouse: Warehouse, pages: DataFrame | str
) -> DataFrame:
    """Load the valid items from quarantined pages and return every item on those pages with its ``outcome``.

    ``pages`` is the landed feed. Its invalid pages are quarantined first, and plays on its valid pages
    are left to the ingest job. Existing rows, including tracks, are never updated. The pages remain in
    quarantine, and their invalid items are written to ``quarantined_items`` with the rejection reason.
    """
    with ingest_run(warehouse) as run, ScratchDir(warehouse.spark) as scratch:
        feed = run.check(pages).feed
        run.open_tables(overwrite=False)
        quarantine = warehouse.table(QUARANTINE_TABLE)
        quarantine.create_if_missing(feed.bad_pages.schema)
        items = rejected_items(
            quarantine.read().filter(F.col("reason").isin(*ITEM_ERRORS))
        )
        items, bounds = scratch.keep_and_measure(
            items.select(*FEED_ORDER, "listener_id", *ITEM_COLUMNS), **time_bounds()
        )
        outcomes = materialize(
            classify_rejected_items(
                items,
                feed.items,
                filter_played_between(warehouse.read("plays"), **bounds),
            )
        )
        invalid_items = outcomes.filter(F.col("outcome").isin(*ITEM_ERRORS))
        warehouse.table(QUARANTINED_ITEMS_TABLE).replace(
            invalid_items.withColumnRenamed("outcome", "reason")
        )
        run.load(outcomes.filter("outcome = 'recovered'"))
    return outcomes


def reconcile_history(
    warehouse: Warehouse,
    pages: DataFrame | str,
    exports: DataFrame,
    cursor_policy: CursorRule = DEFAULT_CURSOR_POLICY,
) -> DataFrame:
    """Reconcile plays with account exports, insert export-only plays, and return the ``reconcile_with_exports`` findings.

    The first run replays ``pages`` one poll at a time, so that the plays they deliver count as polled.
    A second, separately audited run inserts the exported plays. Polled plays are never updated.
    """
    with ingest_run(warehouse) as run:
        feed = run.check(pages).feed
        run.open_tables(["plays"])
        run.load(items_after_page_cursors(feed, warehouse.read("plays"), cursor_policy))
        findings = materialize(
            reconcile_with_exports(warehouse.read("plays"), exports, feed)
        )
    with ingest_run(warehouse) as run:
        run.open_tables(["plays"])
        missing_plays = findings.filter(F.col("finding").isin(*EXPORT_ONLY_FINDINGS))
        default_feed_order = (f"0 AS {name}" for name in FEED_ORDER)
        run.load(
            missing_plays.selectExpr(
                *PLAY_KEY, "exported_track_id AS track_id", *default_feed_order
            )
        )
    return findings
