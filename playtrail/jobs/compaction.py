"""Compaction of the small files produced by frequent appends. Table contents are unchanged."""

from __future__ import annotations

import math
from dataclasses import replace

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, local_month
from playtrail.schemas import history_key_columns
from playtrail.session import shuffle_partitions
from playtrail.sources.table import Table, month_name
from playtrail.sources.warehouse import Warehouse

ROWS_PER_FILE = 10_000_000


def compact_plays(
    warehouse: Warehouse,
    offset_hours: float = LOCAL_UTC_OFFSET_HOURS,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Compact newly appended plays into local-month partitions and return the number of rows rewritten.

    Only months with new plays are rewritten. Rows are range-partitioned evenly by listener and time,
    so a large month or listener spans several files and each listener's plays stay clustered.
    """
    table = warehouse.table("plays")
    version = table.current()
    month = local_month("played_at", offset_hours)
    appended_df = table.read_parts(
        version, [part for part in version.parts if part.month is None]
    )
    affected_months = {
        month_name(row[0]) for row in appended_df.select(month).distinct().collect()
    }
    if not affected_months:
        return 0

    plays_df = table.read(version, affected_months)
    num_partitions = max(
        math.ceil(plays_df.count() / rows_per_file),
        min(len(affected_months), shuffle_partitions(table.spark)),
    )
    sort_columns = [*history_key_columns(plays_df), "played_at"]
    staged = table.stage(
        plays_df.repartitionByRange(num_partitions, month, *sort_columns),
        month,
        sort_by=sort_columns,
    )
    table.publish(
        replace(staged, is_compaction=True),
        version,
        version.parts_outside(affected_months),
    )
    return staged.row_count


def compact_table(table: Table) -> int:
    """Rewrite a table that is not partitioned by month, such as an audit log, into evenly sized files."""
    version = table.current()
    staged = table.stage(table.read(version).hint("rebalance"))
    table.publish(replace(staged, is_compaction=True), version)
    return staged.row_count
