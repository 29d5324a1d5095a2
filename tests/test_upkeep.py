"""Tests for missing-play detection, play recovery and account erasure, using hand-computed cases."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrail.jobs.audit import LOAD_LOG_TABLE
from playtrail.jobs.erasure import erase_unlinked_accounts
from playtrail.jobs.ingest import QUARANTINE_TABLE, backfill
from playtrail.jobs.recovery import (
    QUARANTINED_ITEMS_TABLE,
    reconcile_history,
    recover_quarantined_items,
)
from playtrail.jobs.refresh import FACT_TABLE, refresh_fact
from playtrail.plans.feed import parse_feed
from playtrail.plans.polling import find_coverage_gaps
from playtrail.queries.upkeep import unlinked_listener_erasure
from playtrail.sources import scratch
from tests.builders import (
    naive_datetime,
    make_df,
    item,
    page,
    collect_sorted_rows,
    utc,
    write_tables,
)


def at(hour):
    return utc("2024-01-07") + timedelta(hours=hour)


def test_finds_coverage_gaps_between_previous_play_and_full_page(spark):
    pages = [
        page(1, [item(at(5)), item(at(4))]),
        page(2, [item(at(6)), item(at(5))]),
        page(3, [item(at(8))]),
        page(4, [item(at(9)), item(at(10))]),
        page(5, [item(at(2))]),
        page(6, [item(at(1)), item(at(2))], listener_id=2),
        page(7, [item(at(4)), item(at(4))], listener_id=2),
    ]
    exports_df = make_df(
        spark,
        "history_exports",
        [(1, at(hour), None) for hour in (0, 1, 1, 2, 3, 4, 7)],
    )
    feed_df = parse_feed(make_df(spark, "feed_pages", pages))
    plays_df = make_df(spark, "plays", [(1, at(0), None)])
    assert collect_sorted_rows(
        find_coverage_gaps(feed_df, plays_df, exports_df, page_size=2)
    ) == [
        (
            1,
            1,
            naive_datetime("2024-01-07T00:00"),
            naive_datetime("2024-01-07T04:00"),
            2,
        ),
        (
            4,
            1,
            naive_datetime("2024-01-07T08:00"),
            naive_datetime("2024-01-07T09:00"),
            0,
        ),
        (
            7,
            2,
            naive_datetime("2024-01-07T02:00"),
            naive_datetime("2024-01-07T04:00"),
            None,
        ),
    ]


def test_reconciliation_classifies_discrepancies_and_inserts_missing_plays_once(
    spark, warehouse
):
    warehouse.table("plays").append(
        make_df(spark, "plays", [(1, at(2), "t1"), (1, at(3), "t1"), (2, at(0), "t1")])
    )
    pages_df = make_df(
        spark, "feed_pages", [page(1, [item(at(5)), item(at(1))], fetched_at=at(6))]
    )
    exported_plays = [(1, "t1"), (3, "t2"), (3, None), (4, None), (5, "t1"), (7, "t3")]
    exports_df = make_df(
        spark,
        "history_exports",
        [(1, at(hour), track_id) for hour, track_id in exported_plays],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            reconcile_history(warehouse, pages_df, exports_df)
        )
    ] == [
        (at(1), "behind_cursor", None, "t1"),
        (at(2), "not_exported", "t1", None),
        (at(3), "other_track", "t1", "t2"),
        (at(4), "never_delivered", None, None),
        (at(7), "not_yet_polled", None, "t3"),
    ]
    assert reconcile_history(warehouse, pages_df, exports_df).count() == 2
    assert warehouse.read("plays").count() == 7
    audit_rows = collect_sorted_rows(
        warehouse.read(LOAD_LOG_TABLE).filter("table_name = 'plays'"),
        "created_at",
        "row_count",
    )
    assert [count for _, count in audit_rows] == [1, 3, 0, 0]


def test_quarantine_recovery_loads_valid_items_once_and_preserves_existing_rows(
    spark, warehouse
):
    backfill(
        warehouse, make_df(spark, "feed_pages", [page(0, [item(at(1), popularity=1)])])
    )
    # Synthetic invalid API responses.
    rejected_items = [
        None,
        item(at(3), None),
        item(at(1)),
        item(at(2)),
        item(at(3), popularity=9),
        item(at(3), "t2"),
    ]
    pages_df = make_df(
        spark,
        "feed_pages",
        [page(1, rejected_items), page(2, [item(at(2))]), page(3, "{")],
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            recover_quarantined_items(warehouse, pages_df), "item_pos", "outcome"
        )
    ]
    assert outcomes == [
        "bad_time",
        "missing_id",
        "stored",
        "redelivered",
        "recovered",
        "repeat",
    ]
    recover_quarantined_items(warehouse, pages_df)
    assert collect_sorted_rows(warehouse.read("plays")) == [
        (1, at(1), "t1"),
        (1, at(3), "t1"),
    ]
    assert collect_sorted_rows(warehouse.read("tracks"), "track_id", "popularity") == [
        ("t1", 1)
    ]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINED_ITEMS_TABLE), "item_pos", "reason"
    ) == [(0, "bad_time"), (1, "missing_id")]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE_TABLE), "page_id", "reason"
    ) == [(1, "bad_time"), (3, "malformed")]


def test_interrupted_erasure_completes_on_retry(spark, warehouse, broken_table):
    backfill(
        warehouse,
        make_df(
            spark,
            "feed_pages",
            [page(n, [item(at(1)), item(at(2))], n) for n in (1, 2)],
        ),
    )
    refresh_fact(warehouse)
    warehouse.table("listeners").append(make_df(spark, "listeners", [(1, None)]))
    with broken_table(FACT_TABLE), pytest.raises(OSError):
        erase_unlinked_accounts(warehouse)
    assert erase_unlinked_accounts(warehouse) == {
        "plays": (2, 0, 0),
        LOAD_LOG_TABLE: (6, 0, 0),
        FACT_TABLE: (4, 2, 1),
    }
    rows_after_erasure = collect_sorted_rows(warehouse.read(FACT_TABLE))
    refresh_fact(warehouse)
    assert rows_after_erasure == collect_sorted_rows(warehouse.read(FACT_TABLE))


def test_erasure_removes_unlinked_accounts_from_all_scratch_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    tables = {
        "listeners": [(1, None)],
        "plays": [(1, at(1), "t1"), (2, at(1), "t1")],
        "rare_polls": [page(1, [], 2)],
    }
    unlinked_listener_erasure(
        spark, write_tables(tmp_path / "tables", **tables)
    ).collect()
    parquet_files = Path(tmp_path / "shared").rglob("*.parquet")
    assert {
        row["listener_id"]
        for file in parquet_files
        for row in pq.read_table(file).to_pylist()
    } == {1}
    assert pq.read_table(tmp_path / "tables" / "plays.parquet").num_rows == 2
