from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from playtrail.jobs.audit import REFRESH_LOG_TABLE
from playtrail.jobs.compaction import compact_plays
from playtrail.jobs.ingest import backfill
from playtrail.jobs.refresh import (
    FACT_TABLE,
    read_fact,
    read_fact_changes,
    refresh_fact,
    refresh_table,
    update_fact,
)
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.plans.periods import Period
from playtrail.session import run_concurrently
from playtrail.sources.table import MissingTableError
from tests.builders import (
    naive_datetime,
    make_df,
    item,
    page,
    collect_sorted_rows,
    utc,
    write_tables,
)


@pytest.fixture
def loaded(warehouse, tmp_path):
    export_dir = write_tables(
        tmp_path / "exports",
        artists=[("a1", "Ash")],
        albums=[
            ("b1", "First", "album", None, None, "a1"),
            ("b2", "Second", None, None, None, "A1"),
        ],
        tracks=[
            ("t1", "Alpha", "b1", 1, 1),
            ("t2", "Beta", "b2", 2, 2),
            ("t3", "Gamma", "gone", 3, 3),
        ],
        plays=[
            (1, utc(f"2024-0{month}-10"), track_id)
            for month, track_id in enumerate(["t1", "t2", "t3", "t4", None], 1)
        ],
    )
    warehouse.import_tables(export_dir, LOAD_ORDER)
    return warehouse


def test_fact_keeps_all_plays_with_nulls_for_unmatched_dimensions(loaded):
    assert refresh_fact(loaded, offset_hours=-1) == 5
    assert collect_sorted_rows(
        read_fact(loaded), "played_at", "track_id", "album_id", "artist_id"
    ) == [
        (naive_datetime("2024-01-09T23:00"), "t1", "b1", "a1"),
        (naive_datetime("2024-02-09T23:00"), "t2", "b2", None),
        (naive_datetime("2024-03-09T23:00"), "t3", None, None),
        (naive_datetime("2024-04-09T23:00"), None, None, None),
        (naive_datetime("2024-05-09T23:00"), None, None, None),
    ]
    assert (
        len(read_fact(loaded, Period(date(2024, 2, 28), date(2024, 3, 9))).inputFiles())
        == 2
    )
    start_row, success_row = collect_sorted_rows(
        loaded.read(REFRESH_LOG_TABLE), "status", "rows_affected", "runtime_seconds"
    )
    assert start_row == ("START", None, None)
    assert success_row == ("SUCCESS", 5, round(success_row[2], 2))


def test_missing_source_table_logs_failure_and_raises(warehouse):
    with pytest.raises(MissingTableError):
        refresh_fact(warehouse)
    (status, message), _ = collect_sorted_rows(
        warehouse.read(REFRESH_LOG_TABLE), "status", "message"
    )
    assert status == "FAILURE" and "no table" in message


def test_refresh_tolerates_audit_log_errors_and_preserves_fact_on_failure(
    loaded, broken_table
):
    with broken_table(REFRESH_LOG_TABLE):
        refresh_fact(loaded)
    rows_before = collect_sorted_rows(read_fact(loaded))
    with broken_table(FACT_TABLE), pytest.raises(OSError):
        refresh_fact(loaded, offset_hours=0)
    assert collect_sorted_rows(read_fact(loaded)) == rows_before


def test_incremental_update_matches_full_refresh_and_rewrites_only_affected_months(
    spark, loaded
):
    refresh_fact(loaded)
    base_version = loaded.table(FACT_TABLE).current()
    backfill(
        loaded,
        make_df(
            spark,
            "feed_pages",
            [page(1, [item(utc("2024-06-01"), track_id) for track_id in ("t1", "t4")])],
        ),
    )

    assert update_fact(loaded) == 3
    changes = collect_sorted_rows(
        read_fact_changes(loaded), "played_month", "change_type"
    )
    assert changes == [(1, "update"), (4, "update"), (6, "insert")]
    unchanged_parts = set(base_version.parts) & set(
        loaded.table(FACT_TABLE).current().parts
    )
    assert {part.month for part in unchanged_parts} == {"2024-02", "2024-03", "2024-05"}

    assert update_fact(loaded) == 0
    updated_rows = collect_sorted_rows(read_fact(loaded))
    refresh_fact(loaded)
    assert updated_rows == collect_sorted_rows(read_fact(loaded))


def test_update_stays_incremental_after_compaction(spark, loaded):
    refresh_fact(loaded)
    loaded.table("plays").append(
        make_df(spark, "plays", [(2, utc("2024-01-01"), "t1")])
    )
    compact_plays(loaded)
    loaded.table("plays").append(
        make_df(spark, "plays", [(3, utc("2024-01-01"), "t1")])
    )
    assert update_fact(loaded) == 2
    assert read_fact(loaded).count() == 7


def test_update_falls_back_to_full_refresh_without_valid_baseline(loaded, tmp_path):
    assert update_fact(loaded, offset_hours=0) == 5
    assert update_fact(loaded) == 5

    loaded.table("plays").replace(loaded.read("plays").filter("track_id IS NOT NULL"))
    assert update_fact(loaded) == 4

    loaded.table("tracks").replace(loaded.read("tracks"))
    (tmp_path / "exports" / "tracks.parquet").unlink()
    assert update_fact(loaded) == 4
    assert read_fact(loaded).count() == 4


def test_refresh_table_overwrites_table_with_sql_result(loaded):
    for _ in range(2):
        refresh_table(
            loaded,
            "known",
            "SELECT count(*) AS plays FROM {plays} JOIN {tracks} USING (track_id)",
        )
    assert collect_sorted_rows(loaded.read("known")) == [(3,)]
    assert loaded.read(REFRESH_LOG_TABLE).count() == 4


def test_concurrent_refreshes_preserve_all_audit_records(spark, warehouse):
    def refresh_three_times(table_name):
        for _ in range(3):
            refresh_table(warehouse, table_name, lambda _: spark.range(1))

    for future in run_concurrently(
        spark,
        {table_name: partial(refresh_three_times, table_name) for table_name in "abcd"},
    ).values():
        future.result()
    assert collect_sorted_rows(
        warehouse.read(REFRESH_LOG_TABLE).groupBy("status").count()
    ) == [("START", 12), ("SUCCESS", 12)]
