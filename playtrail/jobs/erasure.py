"""Erasure of listening history for unlinked accounts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.measures import total
from playtrail.jobs.audit import LOAD_LOG_TABLE
from playtrail.jobs.ingest import QUARANTINE_TABLE
from playtrail.jobs.recovery import QUARANTINED_ITEMS_TABLE
from playtrail.jobs.refresh import FACT_TABLE, filter_fact
from playtrail.operators.joins import lookup
from playtrail.schemas import PER_LISTENER
from playtrail.session import run_concurrently
from playtrail.sources.scratch import ScratchDir
from playtrail.sources.warehouse import Warehouse

LISTENER_SOURCE_TABLES = (
    "plays",
    "feed_pages",
    "rare_polls",
    "history_exports",
    "report_requests",
    LOAD_LOG_TABLE,
)
LISTENER_TABLES = (
    *LISTENER_SOURCE_TABLES,
    FACT_TABLE,
    "plays_recent",
    QUARANTINE_TABLE,
    QUARANTINED_ITEMS_TABLE,
)


class ErasureResult(NamedTuple):
    """Erasure metrics for one table."""

    rows_before: int
    rows_erased: int
    listeners_erased: int


def erase_unlinked_accounts(
    warehouse: Warehouse, tables: Sequence[str] = LISTENER_TABLES
) -> dict[str, ErasureResult]:
    """Remove the rows of accounts that are missing from ``listeners``, skipping tables that do not exist.

    Rows with a null listener are kept. Each table is rewritten atomically, and only if it has rows to erase,
    so rerunning completes an interrupted run. This job does not delete files: erasure is only complete
    once the owner of the superseded files has removed them; see ``Table.unused_folders``.
    """
    linked = warehouse.read("listeners").select(*PER_LISTENER)
    tasks = {
        name: partial(_erase_from_table, warehouse, name, linked)
        for name in tables
        if warehouse.table(name).exists()
    }
    return {
        name: future.result()
        for name, future in run_concurrently(warehouse.spark, tasks).items()
    }


def _erase_from_table(
    warehouse: Warehouse, name: str, linked: DataFrame
) -> ErasureResult:
    table = warehouse.table(name)
    base_version = table.current()
    df = table.read(base_version)
    accounts = lookup(
        df.groupBy(*PER_LISTENER).count(),
        linked.withColumn("is_linked", F.lit(True)),
        PER_LISTENER,
    )
    with ScratchDir(warehouse.spark) as scratch:
        accounts, metrics = scratch.keep_and_measure(
            accounts.withColumn(
                "goes", F.expr("is_linked IS NULL AND listener_id IS NOT NULL")
            ),
            rows_before=total("count"),
            rows_erased=total(F.expr("if(goes, count, 0)")),
            listeners_erased=F.count_if("goes"),
        )
        # Materialize the few unlinked accounts separately so Spark plans the join with accurate size statistics.
        unlinked = scratch.keep(accounts.filter("goes").select(*PER_LISTENER))
        drop_unlinked = partial(lookup, side=unlinked, on=PER_LISTENER, how="left_anti")
        if metrics["rows_erased"] and name == FACT_TABLE:
            filter_fact(table, base_version, drop_unlinked)
        elif metrics["rows_erased"]:
            table.publish(table.stage(drop_unlinked(df)), base_version)
    return ErasureResult(**metrics)
