"""Cache of each history's most recent play keys, stored alongside the plays table to avoid full scans."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from playtrail.functions.clock import to_micros
from playtrail.plans.cursors import CursorRule, recent_plays
from playtrail.schemas import PER_LISTENER
from playtrail.sources.scratch import ScratchDir
from playtrail.sources.table import (
    MAX_UNCOMPACTED_UPDATES,
    HistoryUnavailableError,
    Table,
    Version,
)


def read_recent_play_keys(
    plays: Table, version: Version, rule: CursorRule, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Return a superset of the ``recent_plays`` keys for a table version, reading as little data as possible.

    The result is the cached keys plus any plays appended since, so a typical run writes nothing here.
    The cache is refreshed incrementally after a compaction or many appends, and rebuilt from the full
    table only if plays were modified. It is derived from committed plays, so a failed run cannot advance a cursor.
    """
    keys = [*by, "played_at"]
    if not version.parts:
        return plays.read(version).select(*keys)

    cache_table = Table(plays.spark, f"{plays.path}_recent")
    candidates = None
    cache_version = cache_table.current()
    settings = {"overlap_micros": to_micros(rule.overlap), "keys": keys}
    if cache_version.notes.get("settings") == settings:
        source_version = plays.version(cache_version.notes["plays_version"])
        with suppress(HistoryUnavailableError):
            candidates = cache_table.read(cache_version).unionByName(
                plays.read_added(source_version, version).select(*keys)
            )
            if (
                version.extends(source_version)
                and len(version.parts) - len(source_version.parts)
                < MAX_UNCOMPACTED_UPDATES
            ):
                return candidates
    with ScratchDir(plays.spark) as scratch:
        recent_keys = recent_plays(
            plays.read(version).select(*keys) if candidates is None else candidates,
            scratch,
            rule,
            by,
        )
        cache_table.replace(
            recent_keys, notes={"plays_version": version.number, "settings": settings}
        )
    return cache_table.read()
