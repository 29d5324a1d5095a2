from __future__ import annotations

from datetime import date, timedelta

import pytest

from playtrail.jobs.audit import LOAD_LOG_TABLE
from playtrail.jobs.compaction import compact_plays
from playtrail.jobs.ingest import QUARANTINE_TABLE, BadPagesError, backfill, ingest
from playtrail.jobs.recent import read_recent_play_keys
from playtrail.plans.cursors import DEFAULT_CURSOR_POLICY, CursorRule
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.schemas import SINGLE_ACCOUNT, SCHEMAS
from tests.builders import make_df, item, page, collect_sorted_rows, utc
from tests.one_week import FIRST_PAGE, NOW, SECOND_PAGE


def run(warehouse, *pages, **options):
    return ingest(
        warehouse, make_df(warehouse.spark, "feed_pages", pages), now=NOW, **options
    )


def read_audit_lines(warehouse):
    return [
        row[1:]
        for row in collect_sorted_rows(
            warehouse.read(LOAD_LOG_TABLE),
            "created_at",
            "table_name",
            "status",
            "row_count",
        )
    ]


def test_single_account_loads_incrementally_across_runs(warehouse):
    run_counts = [
        run(warehouse, feed_page, by=SINGLE_ACCOUNT)
        for feed_page in (FIRST_PAGE, SECOND_PAGE, SECOND_PAGE)
    ]
    assert [tuple(counts.values()) for counts in run_counts] == [
        (3, 2, 3, 3),
        (0, 1, 4, 3),
        (0, 0, 1, 0),
    ]
    assert collect_sorted_rows(warehouse.read("plays")) == [
        (utc("2024-01-05T16:59:59.999"), "t1"),
        (utc("2024-01-05T17:00"), "t2"),
        (utc("2024-01-07T02:45"), "t4"),
        (utc("2024-01-07T03:00"), "t3"),
        (utc("2024-01-07T03:30"), "t2"),
        (utc("2024-01-07T17:00"), "t1"),
    ]
    assert collect_sorted_rows(warehouse.read("tracks")) == [
        ("t1", "Alpha", "b1", 150_000, 55),
        ("t2", "Beta II", "b2", 210_000, 45),
        ("t3", "Gamma", "b1", 180_000, 30),
        ("t4", "Alpha", "b3", 90_000, 20),
    ]
    assert collect_sorted_rows(
        warehouse.read("albums"), "album_id", "album_release_date", "artist_id"
    ) == [
        ("b1", date(2020, 5, 17), "a1"),
        ("b2", date(1999, 1, 1), "a2"),
        ("b3", date(2001, 7, 1), "a2"),
    ]
    assert read_audit_lines(warehouse)[:6] == [
        ("ALL", "START", 0),
        *((name, "SUCCESS", count) for name, count in run_counts[0].items()),
        ("ALL", "SUCCESS", 3),
    ]
    with pytest.raises(ValueError, match="history per listener"):
        run(warehouse, FIRST_PAGE)


def test_deduplication_and_cursors_are_scoped_per_listener(warehouse):
    played_at = utc("2024-01-06T12:00")
    run(
        warehouse,
        page(
            1,
            [item(played_at, "t1"), item(played_at, "t2"), item(utc("2024-01-07"))],
            listener_id=1,
        ),
    )
    run(
        warehouse,
        page(2, [item(played_at, "t2")], listener_id=2),
        page(3, [item(utc("2024-01-06"), "t9")], listener_id=1),
    )
    assert collect_sorted_rows(warehouse.read("plays")) == [
        (1, played_at, "t1"),
        (1, utc("2024-01-07"), "t1"),
        (2, played_at, "t2"),
    ]
    assert collect_sorted_rows(warehouse.read("tracks"), "track_id") == [
        ("t1",),
        ("t2",),
    ]


def test_empty_feed_creates_tables_and_logs_only_run_status(warehouse):
    assert run(warehouse, page(1, "{}"), page(2, [])) == {}
    assert read_audit_lines(warehouse) == [("ALL", "START", 0), ("ALL", "SUCCESS", 0)]
    assert all(
        warehouse.read(name).schema == SCHEMAS[name]
        for name in (*LOAD_ORDER, LOAD_LOG_TABLE)
    )


def test_explicit_cursor_overrides_derived_cursor(warehouse):
    run(warehouse, FIRST_PAGE, cursor=utc("2024-01-07T03:00"))
    assert read_audit_lines(warehouse)[1:] == [
        *((name, "SKIP", 0) for name in LOAD_ORDER),
        ("ALL", "SUCCESS", 0),
    ]
    assert run(warehouse, FIRST_PAGE)["plays"] == 3
    assert run(warehouse, FIRST_PAGE, cursor=utc("2020-01-01"))["plays"] == 1


def test_backfill_recovers_late_plays_and_is_idempotent(spark, warehouse):
    run(warehouse, SECOND_PAGE)
    pages = make_df(spark, "feed_pages", [FIRST_PAGE, SECOND_PAGE])
    assert backfill(warehouse, pages)["plays"] == 3
    rows_before_rerun = [
        collect_sorted_rows(warehouse.read(name)) for name in LOAD_ORDER
    ]
    assert backfill(warehouse, pages) == {
        "artists": 0,
        "albums": 0,
        "tracks": 4,
        "plays": 0,
    }
    assert [
        collect_sorted_rows(warehouse.read(name)) for name in LOAD_ORDER
    ] == rows_before_rerun


def test_upsert_preserves_columns_not_in_feed_schema(spark, warehouse):
    existing_tracks = make_df(
        spark, "tracks", [("t1", "Old", None, None, 1)]
    ).selectExpr("*", "'folk' AS genre")
    warehouse.table("tracks").append(existing_tracks)
    run(warehouse, page(1, [item(NOW, "t1", popularity=None), item(NOW, "t2")]))
    assert collect_sorted_rows(warehouse.read("tracks")) == [
        ("t1", "Track t1", None, None, None, "folk"),
        ("t2", "Track t2", "b1", 60_000, 50, None),
    ]


def test_invalid_pages_are_quarantined_once_with_raw_body(warehouse):
    # The first two pages are synthetic invalid responses.
    pages = [
        page(7, '{"items":[{"cut'),
        page(8, [item(NOW), item("soon")]),
        page(9, [item(NOW, "t2")]),
    ]
    run(warehouse, *pages, *pages)
    run(warehouse, *pages)
    assert collect_sorted_rows(warehouse.read(QUARANTINE_TABLE)) == [
        (*pages[0], "malformed"),
        (*pages[1], "bad_time"),
    ]
    assert collect_sorted_rows(warehouse.read("plays"), "track_id") == [("t2",)]


def test_strict_mode_fails_before_writing_data_tables(warehouse):
    with pytest.raises(BadPagesError):
        run(warehouse, FIRST_PAGE, page(2, None), strict=True)
    assert not any(
        warehouse.table(name).exists() for name in (*LOAD_ORDER, QUARANTINE_TABLE)
    )
    assert read_audit_lines(warehouse) == [("ALL", "START", 0), ("ALL", "FAILURE", 0)]


@pytest.mark.parametrize(
    "unlabelled", [page(None, [item(NOW)]), page(1, [item(NOW)], listener_id=None)]
)
def test_null_page_id_or_listener_id_fails_run(warehouse, unlabelled):
    with pytest.raises(BadPagesError, match="page_id and listener_id"):
        run(warehouse, unlabelled)


def test_table_creation_failure_is_logged_with_table_name(warehouse, broken_table):
    with broken_table("tracks"), pytest.raises(OSError):
        run(warehouse, FIRST_PAGE)
    assert read_audit_lines(warehouse)[-2:] == [
        ("tracks", "FAILURE", 0),
        ("ALL", "FAILURE", 0),
    ]


@pytest.mark.parametrize("failing", ["albums", "plays"])
def test_failed_write_is_logged_commits_no_plays_and_recovers_on_retry(
    warehouse, broken_table, failing
):
    run(warehouse, page(0, []))
    with broken_table(failing), pytest.raises(OSError):
        run(warehouse, FIRST_PAGE)
    assert read_audit_lines(warehouse)[-2:] == [
        (failing, "FAILURE", 0),
        ("ALL", "FAILURE", 0),
    ]
    assert (
        warehouse.read(LOAD_LOG_TABLE)
        .filter("message = 'OSError: made-up fault'")
        .count()
        == 2
    )
    assert warehouse.read("plays").count() == 0
    run(warehouse, FIRST_PAGE)
    assert [warehouse.read(name).count() for name in LOAD_ORDER] == [3, 2, 3, 3]


def test_audit_log_failure_does_not_abort_load(warehouse, broken_table, caplog):
    with broken_table(LOAD_LOG_TABLE):
        assert run(warehouse, FIRST_PAGE)["plays"] == 3
    assert "could not append to the audit log" in caplog.text


def test_recent_play_keys_reflect_appends_rewrites_and_longer_overlap(spark, warehouse):
    table = warehouse.table("plays")
    early, middle, late = (
        (1, utc(f"2024-01-05T{hour}:00"), "t1") for hour in (10, 13, 16)
    )

    def collect_recent_keys(policy=DEFAULT_CURSOR_POLICY):
        return collect_sorted_rows(
            read_recent_play_keys(table, table.current(), policy)
        )

    table.append(make_df(spark, "plays", [early, middle]))
    assert collect_recent_keys() == [middle[:2]]
    table.append(make_df(spark, "plays", [late]))
    assert collect_recent_keys() == [middle[:2], late[:2]]
    compact_plays(warehouse)
    assert collect_recent_keys() == [late[:2]]
    assert early[:2] in collect_recent_keys(CursorRule(overlap=timedelta(hours=7)))
    table.replace(make_df(spark, "plays", [early]))
    assert collect_recent_keys(CursorRule(overlap=timedelta(hours=7))) == [early[:2]]
