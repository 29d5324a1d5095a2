from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.jobs import report
from playtrail.jobs.full_run import run_pipeline
from playtrail.jobs.ingest import ingest
from playtrail.jobs.refresh import FACT_TABLE, refresh_fact
from playtrail.plans.periods import Period
from playtrail.plans.report import SUMMARY_COLUMNS
from playtrail.schemas import SINGLE_ACCOUNT
from playtrail.sources.warehouse import Warehouse
from tests.builders import make_df, item, page, collect_sorted_rows, utc
from tests.one_week import FIRST_PAGE, NOW, SECOND_PAGE


@pytest.fixture(scope="module")
def one_account(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("one_account")))
    for feed_page in (FIRST_PAGE, SECOND_PAGE):
        ingest(
            warehouse,
            make_df(spark, "feed_pages", [feed_page]),
            now=NOW,
            by=SINGLE_ACCOUNT,
        )
    refresh_fact(warehouse)
    return warehouse


@pytest.mark.parametrize(
    ("first", "last", "measures", "top_track", "leading_artists"),
    [
        (6, 8, (14, 2, 6.0, 4, 1, 3.0, 2, 1, 1.0), ("Beta II", 2), [("Birch", 3)]),
        (
            5,
            8,
            (16, 0, 0.0, 4, 0, 0.0, 2, 0, 0.0),
            ("Alpha", 2),
            [("Ash", 3), ("Birch", 3)],
        ),
        (7, 7, (8, 4, 1.0, 3, 1, 2.0, 2, 1, 1.0), ("Beta II", 1), [("Birch", 2)]),
    ],
)
def test_report_summary_metrics_top_track_and_leading_artists(
    one_account, first, last, measures, top_track, leading_artists
):
    report.write_report(
        one_account, start=date(2024, 1, first), end=date(2024, 1, last)
    )
    overview = collect_sorted_rows(
        report.read_overview(one_account),
        *SUMMARY_COLUMNS,
        "top_track_name",
        "top_track_plays",
    )
    assert overview == [(*measures, *top_track)]
    assert (
        collect_sorted_rows(
            one_account.read(report.LEADING_ARTISTS_TABLE), "artist_name", "plays"
        )
        == leading_artists
    )


def test_report_writes_labels_top_lists_heatmap_and_plays(one_account, warehouse):
    report.write_report(
        one_account,
        start=date(2024, 1, 6),
        end=date(2024, 1, 8),
        output=warehouse,
        top=3,
    )
    assert collect_sorted_rows(
        warehouse.read(report.SUMMARY_TABLE), "minutes_label", "prev_start"
    ) == [("600.0%", date(2024, 1, 3))]
    assert collect_sorted_rows(
        warehouse.read(report.TOP_TRACKS_TABLE), "rank_no", "track_id"
    ) == [(1, "t2"), (2, "t1"), (3, "t3")]
    assert collect_sorted_rows(warehouse.read(report.TOP_ARTISTS_TABLE)) == [
        (1, "a2", "Birch", 3),
        (2, "a1", "Ash", 2),
    ]
    assert collect_sorted_rows(warehouse.read(report.HEATMAP_TABLE)) == [
        (0, 9, 1),
        (0, 10, 2),
        (1, 0, 1),
        (6, 0, 1),
    ]
    rows_in_write_order = (
        warehouse.read(report.REPORT_PLAYS_TABLE)
        .select("period_name", "row_no", "track_id")
        .collect()
    )
    current_period_rows = [
        ("current", row_no, track_id)
        for row_no, track_id in enumerate(["t1", "t2", "t3", "t4", "t2"], 1)
    ]
    assert rows_in_write_order == [*current_period_rows, ("previous", 1, "t1")]


@pytest.mark.parametrize("failing", [report.HEATMAP_TABLE, report.SUMMARY_TABLE])
def test_failure_between_commits_preserves_previous_report(
    one_account, warehouse, broken_table, failing
):
    def collect_report():
        dfs = [report.read_overview(warehouse), *report.read_report(warehouse).values()]
        return [collect_sorted_rows(df) for df in dfs]

    report.write_report(
        one_account, start=date(2024, 1, 6), end=date(2024, 1, 8), output=warehouse
    )
    report_before = collect_report()
    with broken_table(failing), pytest.raises(OSError):
        report.write_report(
            one_account, start=date(2024, 1, 5), end=date(2024, 1, 8), output=warehouse
        )
    assert len(report_before) == 7
    assert collect_report() == report_before


def test_period_without_plays_produces_empty_report(one_account):
    row_counts = report.write_report(
        one_account, start=date(2024, 1, 9), end=date(2024, 1, 12)
    )
    assert set(row_counts.values()) == {0}


def test_pipeline_reports_month_to_date_for_active_listeners_only(spark, warehouse):
    pages_df = make_df(
        spark,
        "feed_pages",
        [page(1, [item(utc("2024-02-01"))], 1), page(2, [item(utc("2024-01-31"))], 2)],
    )
    row_counts = run_pipeline(warehouse, pages_df, now=utc("2024-02-01T18:00"))
    periods = collect_sorted_rows(
        warehouse.read(report.SUMMARY_TABLE), "period_start", "period_end"
    )
    assert periods == [(date(2024, 2, 1), date(2024, 2, 2))]
    listeners_per_table = [
        collect_sorted_rows(warehouse.read(table_name), "listener_id")
        for table_name in row_counts
        if table_name.startswith("report_")
    ]
    assert listeners_per_table == [[(1,)]] * 6


def test_failed_job_skips_downstream_jobs(spark, warehouse, broken_table):
    with broken_table(FACT_TABLE), pytest.raises(OSError, match="made-up fault"):
        run_pipeline(warehouse, make_df(spark, "feed_pages", [FIRST_PAGE]), now=NOW)
    assert warehouse.read("plays").count() == 3
    assert not warehouse.table(report.SUMMARY_TABLE).exists()


@settings(database=None)
@given(st.dates(date(1990, 1, 1), date(2090, 1, 1)), st.integers(0, 4000))
def test_previous_period_is_adjacent_and_same_length(start, extra_days):
    period = Period(start, start + timedelta(days=extra_days))
    assert period.previous.end + timedelta(days=1) == period.start
    assert period.previous.days == period.days == extra_days + 1


@pytest.mark.parametrize(
    "dates", [(date(2024, 1, 2), None), (None, date(2024, 1, 2)), (date.max, date.min)]
)
def test_rejects_incomplete_or_reversed_period(dates):
    with pytest.raises(ValueError):
        Period.chosen(date(2024, 1, 8), *dates)
