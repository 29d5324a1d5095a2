"""Streaming jobs over feed pages. Within a micro-batch, pages are processed in page id order.

Spark's watermark is global, so it would drop the plays of a listener whose feed lags behind the
others. These jobs instead measure lateness per listener, relative to that listener's latest stored play.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtrail.jobs.ingest import ingest_run
from playtrail.jobs.recent import read_recent_play_keys
from playtrail.operators.merge import rows_to_insert
from playtrail.plans.cursors import (
    DEFAULT_CURSOR_POLICY,
    PLAY_KEY,
    CursorRule,
    items_after_page_cursors,
)
from playtrail.plans.feed import FEED_ORDER, Feed, parse_feed
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.schemas import PER_LISTENER, SCHEMAS, declared_schema
from playtrail.sources.scratch import ScratchDir
from playtrail.sources.table import (
    MAX_UNCOMPACTED_UPDATES,
    CommitMetadata,
    StagedWrite,
    Table,
    Version,
)
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.runtime import Schedule, write_stream

STREAMED_PAGES = "streamed_pages"


def start_ingest(
    pages: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    rule: CursorRule = DEFAULT_CURSOR_POLICY,
    by: Sequence[str] = PER_LISTENER,
) -> StreamingQuery:
    """Stream pages into the four tables, applying each exactly once, as if in its own run, regardless of batching.

    Duplicate pages are ignored no matter how late they arrive, while late unseen pages are still loaded.
    Each batch is audited as one run. If it fails before its plays are committed, its cursors do not
    advance and its pages are not marked as seen, so retrying it produces the same tables.
    """
    plays_table = warehouse.table("plays")
    page_ids_table = warehouse.table(STREAMED_PAGES)
    for name in LOAD_ORDER:
        warehouse.table(name).create_if_missing(declared_schema(name, by))

    def ingest_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        # Only the version of the page ids that was committed with the plays is valid.
        version_number = plays_table.current().notes.get(STREAMED_PAGES)
        seen_version = (
            page_ids_table.version(version_number)
            if version_number
            else Version(schema=pages.select("page_id").schema)
        )
        seen_ids_df = page_ids_table.read(seen_version).filter(
            F.col("page_id") >= batch_df.agg(F.min("page_id")).first()[0]
        )
        with ingest_run(warehouse, by) as run:
            validated = run.check(batch_df.join(seen_ids_df, "page_id", "left_anti"))
            run.open_tables()
            metadata = {
                **metadata,
                STREAMED_PAGES: _record_seen_page_ids(
                    page_ids_table, seen_version, validated.feed.pages.select("page_id")
                ),
            }
            if validated.item_count:
                recent_plays = run.recent_plays(rule)
                run.load(
                    items_after_page_cursors(validated.feed, recent_plays, rule, by),
                    recent_plays,
                    metadata,
                )
            if (base := plays_table.current()).notes.get(
                STREAMED_PAGES
            ) == version_number:
                plays_table.publish(
                    StagedWrite(base.schema), base, base.parts, metadata
                )

    return write_stream(pages, plays_table, schedule, ingest_batch)


def _record_seen_page_ids(
    table: Table, seen_version: Version, new_ids_df: DataFrame
) -> int:
    """Commit the page ids of ``seen_version`` plus the new ids, and return the new version number."""
    base = table.current()
    if len(seen_version.parts) < MAX_UNCOMPACTED_UPDATES:
        table.publish(table.stage(new_ids_df), base, seen_version.parts)
    else:
        table.publish(
            table.stage(table.read(seen_version).union(new_ids_df).orderBy("page_id")),
            base,
        )
    return base.number + 1


def start_late_dedup(
    pages: DataFrame,
    table: Table,
    schedule: Schedule,
    max_lateness: timedelta = DEFAULT_CURSOR_POLICY.overlap,
) -> StreamingQuery:
    """Append deduplicated plays from valid pages, dropping any that lag ``max_lateness`` behind the listener's earlier pages.

    Only plays recent enough to still receive duplicates are tracked between batches.
    """
    policy = CursorRule(overlap=max_lateness, lookback=None)
    table.create_if_missing(
        StructType([*SCHEMAS["plays"], SCHEMAS["feed_pages"]["page_id"]])
    )

    def append_new_plays(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with ScratchDir(table.spark) as scratch:
            feed = Feed(
                scratch.keep(
                    parse_feed(batch_df).with_item_columns("played_at", "track_id").rows
                )
            )
            recent_keys_df = read_recent_play_keys(table, table.current(), policy)
            on_time_df = items_after_page_cursors(feed, recent_keys_df, policy)
            table.append(
                rows_to_insert(recent_keys_df, on_time_df, PLAY_KEY, FEED_ORDER),
                metadata,
            )

    return write_stream(pages, table, schedule, append_new_plays)
