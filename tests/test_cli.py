from __future__ import annotations

import json

import pytest

from playtrail.cli import main
from playtrail.sources.landing import land_pages
from tests.builders import (
    make_df,
    collect_sorted_rows,
    utc,
    write_parquet_file,
    write_tables,
)
from tests.one_week import FIRST_PAGE, SECOND_PAGE


@pytest.fixture
def command(warehouse, capsys):
    def run_cli(*args):
        main([*map(str, args), "--warehouse", warehouse.root])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_subcommands_run_in_sequence(spark, command, warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    sql_file = tmp_path / "weekend.sql"
    land_pages(make_df(spark, "feed_pages", [FIRST_PAGE]), str(feed_dir))
    assert (
        command(
            "ingest",
            "--feed",
            feed_dir,
            "--now",
            "2024-01-08T00:00Z",
            "--lookback-hours",
            24,
        )["plays"]
        == 1
    )
    assert command("backfill", "--feed", feed_dir)["plays"] == 3
    land_pages(make_df(spark, "feed_pages", [SECOND_PAGE]), str(feed_dir))
    command("stream", "--feed", feed_dir, "--checkpoint", tmp_path / "progress")

    assert command("compact")["plays"] == 7
    assert len(command("unused", "--tables", "plays")) == 3
    assert command("refresh", "--incremental") == {"play_facts": 7}
    assert (
        command("report", "--today", "2024-01-08", "--top", 2)["report_top_tracks"] == 2
    )

    sql_file.write_text(
        "SELECT count(*) AS plays FROM {play_facts} WHERE played_daytype = 'Weekend'"
    )
    command("derive", "--table", "weekend", "--sql-file", sql_file)
    assert collect_sorted_rows(warehouse.read("weekend")) == [(4,)]
    streaks_path = command(
        "query", "listening_streaks", "--output", tmp_path / "streaks"
    )
    assert collect_sorted_rows(spark.read.parquet(streaks_path), "longest_days") == [
        (4,)
    ]
    saturday_args = ("--start", "2024-01-06", "--end", "2024-01-06")
    top_tracks_path = command(
        "query", "top_five_tracks", *saturday_args, "--output", tmp_path / "top"
    )
    assert collect_sorted_rows(spark.read.parquet(top_tracks_path)) == [
        (1, "t2", "Beta II", 1)
    ]


def test_run_builds_single_account_report_from_saved_responses(
    command, warehouse, tmp_path
):
    (tmp_path / "answers").mkdir()
    (tmp_path / "answers" / "week.json").write_text(
        f"{FIRST_PAGE[-1]}\n{SECOND_PAGE[-1]}\n"
    )
    command(
        "run", "--feed", tmp_path / "answers", "--bare-answers", "--now", "2024-01-08"
    )
    assert collect_sorted_rows(warehouse.read("report_top_tracks"))[0] == (
        1,
        "t2",
        "Beta II",
        3,
    )


def test_follow_enriches_streamed_plays_with_imported_catalog(
    command, warehouse, tmp_path
):
    export_dir = write_tables(
        tmp_path / "exports", tracks=[("t1", "Alpha", None, None, None)]
    )
    command("import", "--source", export_dir, "--tables", "artists", "albums", "tracks")
    write_parquet_file(
        tmp_path / "arrivals" / "0.parquet", "plays", [(1, utc("2024-01-05"), "t1")]
    )
    for table, row_count in (("enriched_plays", 1), ("trending_tracks", 4)):
        command(
            "follow",
            table,
            "--input",
            tmp_path / "arrivals",
            "--checkpoint",
            tmp_path / table,
        )
        assert (
            collect_sorted_rows(warehouse.read(table), "track_name")
            == [("Alpha",)] * row_count
        )
