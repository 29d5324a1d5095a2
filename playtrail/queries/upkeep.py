"""Queries that detect and recover missing plays and erase unlinked accounts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.clock import to_utc_timestamp_ntz
from playtrail.jobs.erasure import LISTENER_SOURCE_TABLES, erase_unlinked_accounts
from playtrail.jobs.recovery import reconcile_history, recover_quarantined_items
from playtrail.jobs.refresh import FACT_TABLE
from playtrail.plans.catalog import Catalog
from playtrail.plans.fact import build_fact
from playtrail.plans.feed import FEED_ORDER, Feed, parse_feed
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.plans.polling import find_coverage_gaps
from playtrail.queries.common import read_catalog, create_temp_warehouse
from playtrail.queries.sql import (
    FEED_ITEMS_SQL,
    ITEM_CURSORS_SQL,
    LOADED_TABLES_SQL,
    PAGE_CURSORS_SQL,
)
from playtrail.session import run_concurrently
from playtrail.sources.scratch import ScratchDir, materialize, write_parquet
from playtrail.sources.warehouse import read_table

_FEED_TABLES = ("feed_pages", "rare_polls")


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full pages that leave a gap after the listener's previous play, and count the exported plays in each gap."""
    plays, exports = (
        read_table(spark, data_dir, name) for name in ("plays", "history_exports")
    )

    def find_feed_gaps(name: str) -> DataFrame:
        feed = Feed(
            materialize(
                parse_feed(read_table(spark, data_dir, name))
                .with_item_columns("played_at")
                .rows
            )
        )
        return find_coverage_gaps(feed, plays, exports).select(
            F.lit(name).alias("feed_name"), "*"
        )

    futures = run_concurrently(
        spark, {name: partial(find_feed_gaps, name) for name in _FEED_TABLES}
    )
    return reduce(DataFrame.union, (future.result() for future in futures.values()))


_COVERAGE_GAPS_SQL = f"""
WITH {FEED_ITEMS_SQL},
sized AS (SELECT page_id, listener_id, count(*) AS size, min(played_at) AS gap_end, max(played_at) AS newest
          FROM items GROUP BY ALL),
bounded AS (
    SELECT *, greatest((SELECT max(played_at)::TIMESTAMP FROM plays WHERE listener_id = p.listener_id),
                       (SELECT max(newest) FROM sized WHERE listener_id = p.listener_id AND page_id < p.page_id))
              AS gap_start
    FROM sized p WHERE size >= 50),
unseen AS (SELECT listener_id, played_at::TIMESTAMP AS played_at FROM history_exports
           EXCEPT SELECT listener_id, played_at FROM items)
SELECT 'feed_pages' AS feed_name, page_id, listener_id, gap_start, gap_end,
       CASE WHEN listener_id IN (SELECT listener_id FROM history_exports) THEN (
           SELECT count(*) FROM unseen
           WHERE listener_id = g.listener_id AND played_at > gap_start AND played_at < gap_end) END AS lost_plays
FROM bounded g WHERE gap_end > gap_start
"""
FEED_COVERAGE_GAPS_SQL = " UNION ALL ".join(
    f"({_COVERAGE_GAPS_SQL.replace('feed_pages', name)})" for name in _FEED_TABLES
)


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``rare_polls`` and backfill plays found only in exports; return each discrepancy and its cause."""
    warehouse = create_temp_warehouse(spark, data_dir, "plays")
    pages, exports = (
        read_table(spark, data_dir, name) for name in ("rare_polls", "history_exports")
    )
    return reconcile_history(warehouse, pages, exports).withColumn(
        "played_at", to_utc_timestamp_ntz("played_at")
    )


HISTORY_RECONCILIATION_SQL = f"""
WITH RECURSIVE {FEED_ITEMS_SQL.replace("feed_pages", "rare_polls")},
{ITEM_CURSORS_SQL}, {PAGE_CURSORS_SQL}, {LOADED_TABLES_SQL},
exported AS (SELECT listener_id, played_at::TIMESTAMP AS played_at, min(track_id) AS track_id, true AS is_exported
             FROM history_exports GROUP BY 1, 2),
compared AS (
    SELECT listener_id, played_at, is_new IS NOT NULL AS is_polled, coalesce(is_exported, false) AS is_exported,
           p.track_id AS polled_track_id, e.track_id AS exported_track_id
    FROM (FROM loaded_plays SEMI JOIN exported USING (listener_id)) p
    FULL JOIN exported e USING (listener_id, played_at))
SELECT listener_id, played_at,
       CASE WHEN is_polled THEN if(is_exported, 'other_track', 'not_exported')
            WHEN EXISTS (FROM items WHERE listener_id = c.listener_id AND played_at = c.played_at) THEN 'behind_cursor'
            WHEN EXISTS (FROM checked_pages WHERE listener_id = c.listener_id AND fetched_at >= c.played_at
                                              AND status IN ('ok', 'empty')) THEN 'never_delivered'
            ELSE 'not_yet_polled' END AS finding,
       polled_track_id, exported_track_id
FROM compared c WHERE is_polled <> is_exported OR polled_track_id IS DISTINCT FROM exported_track_id
"""


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid plays from quarantined pages; return all their items, with the album artist for recovered ones."""
    warehouse = create_temp_warehouse(spark, data_dir, *LOAD_ORDER)
    outcomes = recover_quarantined_items(
        warehouse, read_table(spark, data_dir, "feed_pages")
    )
    items = outcomes.select(
        *FEED_ORDER, "listener_id", "played_at", "track_id", "outcome"
    )
    enriched_df = Catalog.read(warehouse.read).describe(items, keep_unknown_ids=True)
    result_df = enriched_df.selectExpr(
        *items.columns, "if(outcome = 'recovered', artist_id, NULL) AS artist_id"
    )
    return result_df.withColumn("played_at", to_utc_timestamp_ntz("played_at"))


QUARANTINE_SALVAGE_SQL = f"""
WITH {FEED_ITEMS_SQL},
rejected AS (
    SELECT *, row_number() OVER (ORDER BY page_id, item_pos) AS seq,
           CASE WHEN played_at IS NULL THEN 'bad_time'
                WHEN track_id IS NULL OR album_id IS NULL OR artist_id IS NULL THEN 'missing_id'
                WHEN EXISTS (FROM plays WHERE listener_id = i.listener_id AND played_at::TIMESTAMP = i.played_at)
                     THEN 'stored'
                WHEN EXISTS (FROM items WHERE listener_id = i.listener_id AND played_at = i.played_at)
                     THEN 'redelivered' END AS obstacle
    FROM typed i WHERE page_id IN (SELECT page_id FROM checked_pages WHERE status IN ('bad_time', 'missing_id'))),
judged AS (
    SELECT *, coalesce(obstacle, if(seq = min(seq) OVER (PARTITION BY listener_id, played_at, obstacle),
                                    'recovered', 'repeat')) AS outcome
    FROM rejected),
passing AS (FROM judged WHERE outcome = 'recovered'), {LOADED_TABLES_SQL}
SELECT page_id, item_pos, listener_id, played_at, i.track_id, outcome, b.artist_id
FROM judged i LEFT JOIN loaded_tracks t ON t.track_id = i.track_id AND outcome = 'recovered'
LEFT JOIN loaded_albums b ON b.album_id = t.album_id
"""


def unlinked_listener_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase unlinked accounts from copies of the fact table and six source tables; return before and after counts.

    This query owns the copies, so it also deletes the files that the erasure has superseded.
    """
    warehouse = create_temp_warehouse(spark, data_dir, "listeners")
    source_dfs = {
        name: read_table(spark, data_dir, name) for name in LISTENER_SOURCE_TABLES
    }
    source_dfs[FACT_TABLE] = build_fact(
        source_dfs["plays"], read_catalog(spark, data_dir)
    )
    scratch_dirs = {name: ScratchDir(spark) for name in source_dfs}

    def copy_table(name: str) -> None:
        write_parquet(source_dfs[name], path := scratch_dirs[name].new_path())
        warehouse.table(name).create_from(path)

    for future in run_concurrently(
        spark, {name: partial(copy_table, name) for name in source_dfs}
    ).values():
        future.result()
    summary_dfs = []
    for name, erasure_stats in erase_unlinked_accounts(warehouse).items():
        if erasure_stats.rows_erased:
            scratch_dirs[name].discard()
        summary_cols = {"table_name": F.lit("fact" if name == FACT_TABLE else name)}
        summary_cols |= {
            col_name: F.lit(value).cast("long")
            for col_name, value in erasure_stats._asdict().items()
        }
        summary_cols |= {
            "rows_after": F.count("*"),
            "listeners_after": F.count_distinct("listener_id"),
        }
        summary_dfs.append(
            warehouse.read(name).agg(
                *(expr.alias(col_name) for col_name, expr in summary_cols.items())
            )
        )
    return reduce(DataFrame.union, summary_dfs)


UNLINKED_LISTENER_ERASURE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (goes) AS rows_erased,
               count(DISTINCT listener_id) FILTER (goes) AS listeners_erased, count(*) FILTER (NOT goes) AS rows_after,
               count(DISTINCT listener_id) FILTER (NOT goes) AS listeners_after
        FROM (SELECT listener_id, listener_id NOT IN (SELECT listener_id FROM listeners) AS goes FROM {table})"""
    for name, table in {
        "fact": "plays",
        **{name: name for name in LISTENER_SOURCE_TABLES},
    }.items()
)
