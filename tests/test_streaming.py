"""Test the streaming jobs across micro-batches, restarts and failures. Each `deliver` call restarts the query."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtrail.jobs.audit import LOAD_LOG_TABLE
from playtrail.jobs.ingest import QUARANTINE_TABLE, ingest
from playtrail.plans.catalog import Catalog
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.schemas import SINGLE_ACCOUNT
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming import alerts, feed
from playtrail.streaming.runtime import Schedule, read_table_stream, write_stream
from tests.builders import (
    naive_datetime,
    make_df,
    item,
    page,
    collect_sorted_rows,
    utc,
    write_parquet_file,
)
from tests.one_week import FIRST_PAGE, NOW, SECOND_PAGE


def at(time):
    return utc(f"2024-03-10T{time}")


def local(time):
    return naive_datetime(f"2024-03-10T{time}") + timedelta(hours=7)


@pytest.fixture
def table(warehouse):
    return warehouse.table("output")


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, tmp_path, schedule):
    """Return a helper that writes any given rows to the landing directory and streams all available data."""
    landing_dir = tmp_path / "landing"

    def run_stream(start_query, table_name, rows=()):
        if rows:
            write_parquet_file(
                landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
                table_name,
                rows,
            )
        start_query(
            read_table_stream(spark, str(landing_dir), table_name), schedule=schedule
        ).awaitTermination()

    return run_stream


@pytest.fixture
def catalog(spark):
    tracks = [
        ("t1", "One", "b1", 90_000, 1),
        ("t2", "Two", "b1", 60_000, 1),
        ("t3", None, None, None, None),
    ]
    albums = [("b1", None, None, None, None, "a1")]
    artists = [("a1", None)]
    return Catalog(
        make_df(spark, "tracks", tracks),
        make_df(spark, "albums", albums),
        make_df(spark, "artists", artists),
    )


def test_batch_committed_before_crash_is_not_duplicated_on_restart(deliver, table):
    def start_query(stream_df, schedule, crash=False):
        def write_batch(batch_df, commit_metadata):
            table.append(batch_df, commit_metadata)
            if crash:
                raise OSError("made-up fault")

        return write_stream(
            stream_df.groupBy("listener_id").count(),
            table,
            schedule,
            write_batch,
            "update",
        )

    with pytest.raises(StreamingQueryException):
        deliver(partial(start_query, crash=True), "plays", [(1, at("01:00"), None)])
    deliver(start_query, "plays", [(1, at("02:00"), None)])
    assert collect_sorted_rows(table.read()) == [(1, 1), (1, 2)]


def test_streams_sharing_a_sink_track_batch_ids_independently(spark, table, tmp_path):
    write_parquet_file(
        tmp_path / "landing" / "0.parquet", "plays", [(1, at("01:00"), None)]
    )
    for checkpoint_name in ("first", "second"):
        stream_df = read_table_stream(spark, str(tmp_path / "landing"), "plays")
        write_stream(
            stream_df, table, Schedule(str(tmp_path / checkpoint_name)), table.append
        ).awaitTermination()
    assert table.read().count() == 2


def test_streaming_ingest_matches_batch_ingest_after_crash(
    spark, deliver, warehouse, broken_table, tmp_path
):
    start_query = partial(feed.start_ingest, warehouse=warehouse)
    deliver(start_query, "feed_pages", [FIRST_PAGE])
    with broken_table("plays"), pytest.raises(StreamingQueryException):
        deliver(start_query, "feed_pages", [FIRST_PAGE, SECOND_PAGE, page(3, None)])
    deliver(start_query, "feed_pages")

    batch_warehouse = Warehouse(spark, str(tmp_path / "by_runs"))
    for feed_page in (FIRST_PAGE, SECOND_PAGE):
        ingest(batch_warehouse, make_df(spark, "feed_pages", [feed_page]), now=NOW)
    for table_name in LOAD_ORDER:
        assert collect_sorted_rows(warehouse.read(table_name)) == collect_sorted_rows(
            batch_warehouse.read(table_name)
        )
    assert collect_sorted_rows(warehouse.read(QUARANTINE_TABLE), "page_id") == [(3,)]
    run_statuses = collect_sorted_rows(
        warehouse.read(LOAD_LOG_TABLE).filter("table_name = 'ALL'"), "status"
    )
    assert Counter(status for (status,) in run_statuses) == {
        "START": 3,
        "SUCCESS": 2,
        "FAILURE": 1,
    }


def test_duplicate_page_in_next_batch_is_ignored(deliver, warehouse):
    feed_page = page(
        1,
        [item(at("05:00"), popularity=1), item(at("01:00"), popularity=2)],
        fetched_at=at("06:00"),
    )
    for _ in range(2):
        deliver(
            partial(feed.start_ingest, warehouse=warehouse), "feed_pages", [feed_page]
        )
    assert collect_sorted_rows(warehouse.read("tracks"), "popularity") == [(2,)]


def test_ingest_skips_old_duplicate_page_but_loads_late_page(deliver, warehouse):
    start_query = partial(feed.start_ingest, warehouse=warehouse)
    first_page, late_page, last_page = (
        page(n, [item(at(f"05:0{n}"), f"t{n % 2}", popularity=n)]) for n in (1, 2, 3)
    )
    deliver(start_query, "feed_pages", [first_page, last_page])
    deliver(start_query, "feed_pages", [first_page, late_page])
    assert collect_sorted_rows(warehouse.read("tracks"), "track_id", "popularity") == [
        ("t0", 2),
        ("t1", 3),
    ]
    assert warehouse.read("plays").count() == 3


def test_single_account_ingest_works_without_listener_id(deliver, warehouse):
    start_query = partial(feed.start_ingest, warehouse=warehouse, by=SINGLE_ACCOUNT)
    deliver(start_query, "feed_pages", [page(1, [item(at("05:00"))], listener_id=None)])
    second_page_items = [
        item(at("05:00"), "t2"),
        item(at("04:31"), "t3"),
        item(at("04:30"), "t4"),
    ]
    deliver(start_query, "feed_pages", [page(2, second_page_items, listener_id=None)])
    assert collect_sorted_rows(warehouse.read("plays")) == [
        (at("04:31"), "t3"),
        (at("05:00"), "t1"),
    ]
    assert collect_sorted_rows(warehouse.read("tracks"), "track_id") == [
        ("t1",),
        ("t2",),
        ("t3",),
    ]


def read_all_written_rows(warehouse):
    """Return the total row count of all Parquet files in the warehouse, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root).rglob("*.parquet")
    )


def test_single_page_batch_avoids_write_amplification(deliver, warehouse):
    start_query = partial(feed.start_ingest, warehouse=warehouse)
    deliver(
        start_query,
        "feed_pages",
        [page(n, [item(at("05:00"), f"t{n}")], listener_id=n) for n in range(500)],
    )
    deliver(start_query, "feed_pages", [page(500, [item(at("06:00"))])])
    row_count_before = read_all_written_rows(warehouse)
    deliver(start_query, "feed_pages", [page(501, [item(at("07:00"), popularity=1)])])
    assert (
        read_all_written_rows(warehouse) - row_count_before == 9
    ), "a play, a track, a page id and six audit lines"
    assert collect_sorted_rows(
        warehouse.read("tracks").groupBy("popularity").count()
    ) == [(1, 1), (50, 499)]


def test_watermark_applies_per_listener_and_only_between_pages(deliver, table):
    start_query = partial(feed.start_late_dedup, table=table)
    deliver(
        start_query, "feed_pages", [page(1, [item(at("12:00")), item(at("01:00"))])]
    )
    late_items = [item(at("11:30")), item(at("11:31")), item(at("12:00"), "t2")]
    deliver(
        start_query,
        "feed_pages",
        [page(2, late_items), page(3, [item(at("02:00"))], listener_id=2)],
    )
    assert collect_sorted_rows(table.read()) == [
        (1, at("01:00"), "t1", 1),
        (1, at("11:31"), "t1", 2),
        (1, at("12:00"), "t1", 1),
        (2, at("02:00"), "t1", 3),
    ]


def test_stall_alerts_do_not_depend_on_lag_or_batch_boundaries(deliver, table):
    rng = Random(7)
    statuses = ["START", "START", "SUCCESS", "FAILURE", "SKIP"]
    events = [
        (rng.randrange(4), rng.choice(statuses), rng.randrange(400)) for _ in range(300)
    ]
    arrivals = sorted(
        events + events[:50], key=lambda event: event[2] + rng.uniform(0, 29.9)
    )
    log_rows = [
        (listener_id, "ALL", status, 0, None, at("00:00") + timedelta(minutes=minute))
        for listener_id, status, minute in arrivals
    ]
    completed_starts = {
        (listener_id, minute - duration)
        for listener_id, status, minute in events
        if status in statuses[2:4]
        for duration in range(11)
    }
    stalled_starts = sorted(
        {
            (listener_id, minute)
            for listener_id, status, minute in events
            if status == "START"
        }
        - completed_starts
    )

    for offset in range(0, len(log_rows), 90):
        deliver(
            partial(alerts.start_stall_alerts, table=table),
            "etl_logs",
            log_rows[offset : offset + 90],
        )
    assert 0 < table.read().count() < len(stalled_starts)
    alerts.finalize_stall_alerts(table)
    expected = [
        (listener_id, naive_datetime("2024-03-10") + timedelta(minutes=minute))
        for listener_id, minute in stalled_starts
    ]
    assert collect_sorted_rows(table.read(), "listener_id", "started_at") == expected


def test_start_events_replayed_after_watermark_emit_no_new_alerts(deliver, table):
    def make_log_row(status, time):
        return 1, "ALL", status, 0, None, at(time)

    start_events = [make_log_row("START", "01:00"), make_log_row("START", "02:00")]
    for log_rows in (
        [
            *start_events,
            make_log_row("SUCCESS", "02:10"),
            make_log_row("SUCCESS", "09:00"),
        ],
        start_events,
    ):
        deliver(partial(alerts.start_stall_alerts, table=table), "etl_logs", log_rows)
    assert collect_sorted_rows(table.read()) == [
        (1, naive_datetime("2024-03-10T01:00"), naive_datetime("2024-03-10T01:10"))
    ]
