"""Test query plan properties that matter at scale by configuring Spark to treat small data as large."""

from __future__ import annotations

import re
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from playtrail.jobs.refresh import read_fact, refresh_fact
from playtrail.operators.joins import lookup, salted_lookup
from playtrail.plans.cursors import recent_plays
from playtrail.plans.fact import build_fact
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.queries import facts, feed, ingest, periods, reports
from playtrail.queries.common import read_catalog
from playtrail.session import session_settings
from playtrail.sources.scratch import ScratchDir
from playtrail.sources.warehouse import read_table
from tests.builders import item, page, collect_sorted_rows, utc, write_tables
from tests.sql_comparison import assert_matches_sql
from tests.task_log import watched_tasks

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}
MANY_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def final_plan(spark, capsys):
    def get_final_plan(df):
        df.collect()
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def one_hit_plays(spark):
    """Return skewed plays in which a single track accounts for a third of the rows."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS listener_id",
        "timestamp_seconds(id) AS played_at",
        "if(id % 3 = 0, 'x', hex(id)) AS track_id",
    )


def test_period_filter_is_pushed_down_and_columns_are_pruned(
    spark, sample_folder, final_plan
):
    plan = final_plan(reports.top_five_tracks(spark, sample_folder))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(played_at.*LessThan\(played_at", plan
    )
    assert "ReadSchema: struct<played_at:timestamp,track_id:string>" in plan
    assert "ReadSchema: struct<track_id:string,track_name:string>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_folder, final_plan):
    assert "TakeOrderedAndProject" in final_plan(
        reports.top_five_artists(spark, sample_folder)
    )
    for query in (reports.top_five_tracks_by_listener, reports.top_artists_tied):
        assert re.search(
            r"WindowGroupLimit .*Partial", final_plan(query(spark, sample_folder))
        )


def test_small_catalog_is_broadcast(spark, sample_folder, final_plan):
    fact_df = build_fact(
        read_table(spark, sample_folder, "plays"), read_catalog(spark, sample_folder)
    )
    assert set(re.findall(r"\w+Join", final_plan(fact_df))) == {"BroadcastHashJoin"}


def test_large_catalog_shuffles_plays_once_with_skew_join(
    spark, awkward_folder, one_hit_plays, final_plan
):
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = final_plan(
            build_fact(one_hit_plays, read_catalog(spark, awkward_folder))
        )
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "skew=true" in last_join and "track_id" in last_join
    assert "Broadcast" not in plan


def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    spark, one_hit_plays, final_plan
):
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup(
            one_hit_plays, one_hit_plays.groupBy("track_id").count(), ["track_id"]
        )
        assert "skew=true" in final_plan(
            joined_df.groupBy("track_id").max("count", "listener_id")
        )


def test_salting_distributes_hot_key_without_aqe(spark, one_hit_plays):
    tracks_df = one_hit_plays.selectExpr("track_id", "track_id AS found").distinct()
    with session_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_lookup(one_hit_plays, tracks_df, ["track_id"], salts=16)
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.expr("count_if(found = track_id) AS matched")
        )
        partition_sizes = [
            size for (size,) in collect_sorted_rows(partition_counts_df, "matched")
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 12_000


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (facts.fact_refresh, facts.FACT_REFRESH_SQL),
        (ingest.incremental_ingest, ingest.INCREMENTAL_INGEST_SQL),
    ],
    ids=["fact", "ingest"],
)
def test_results_match_sql_with_broadcast_disabled(spark, awkward_folder, query, sql):
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(query(spark, awkward_folder), sql, awkward_folder)


def test_fact_files_have_disjoint_time_ranges_with_shuffle_joins(
    spark, warehouse, sample_folder
):
    warehouse.import_tables(sample_folder, LOAD_ORDER)
    with session_settings(spark, MANY_TASKS_CONF):
        refresh_fact(warehouse)
    grouped_by_file = read_fact(warehouse).groupBy(F.input_file_name().alias("file"))
    time_ranges = collect_sorted_rows(
        grouped_by_file.agg(F.min("played_at"), F.max("played_at")).drop("file")
    )
    assert 32 <= len(time_ranges) <= 32 + 15
    assert all(
        prev_end < next_start
        for (_, prev_end), (next_start, _) in pairwise(time_ranges)
    )


@pytest.fixture(scope="module")
def always_on_folder(tmp_path_factory):
    """Write 60,000 time-ordered plays over 90 days. Listener 0 has a third of them and requests 4,005 periods."""
    start = utc("2024-01-01")
    days = [date(2024, 1, 1) + timedelta(days=day) for day in range(90)]
    plays = [
        (n % 3 and n % 499 + 1, start + timedelta(seconds=129 * n), f"t{n * n % 211}")
        for n in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("always_on"),
        plays=plays,
        tracks=[(f"t{n}", f"Track {n}", f"b{n % 9}", 1000 * n, 1) for n in range(200)],
        albums=[(f"b{n}", None, None, None, None, f"a{n}") for n in range(9)],
        artists=[(f"a{n}", f"Artist {n}") for n in range(8)],
        report_requests=[
            (n, 0, days[-1], *period) for n, period in enumerate(combinations(days, 2))
        ],
        feed_pages=[
            page(n, [item(played_at), item(played_at + timedelta(1))], listener_id)
            for n, (listener_id, played_at, _) in enumerate(plays[-9:])
        ],
    )


@pytest.mark.parametrize("by", [("listener_id",), ()])
def test_recent_plays_does_not_shuffle_full_history_to_one_task(spark, by):
    plays_df = spark.range(60_000, numPartitions=50).selectExpr(
        "if(id % 3 = 0, 0, id % 499 + 1) AS listener_id",
        "timestamp_seconds(id) AS played_at",
    )
    with_idle_listener_df = plays_df.union(
        plays_df.selectExpr("-1", "played_at").limit(1)
    )
    with session_settings(spark, MANY_TASKS_CONF), watched_tasks(
        spark
    ) as tasks, ScratchDir(spark) as scratch:
        recent_rows = collect_sorted_rows(
            recent_plays(with_idle_listener_df, scratch, by=by)
        )
    assert max(task.received for task in tasks) < 20_000 / 3
    assert sum(listener_id == 0 for listener_id, _ in recent_rows) == (
        601 if by else 600
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (feed.feed_item_outcomes, feed.FEED_ITEM_OUTCOMES_SQL),
        (feed.poll_replay, feed.POLL_REPLAY_SQL),
    ],
    ids=["items", "polls"],
)
def test_feed_queries_do_not_shuffle_play_history(spark, always_on_folder, query, sql):
    with session_settings(spark, MANY_TASKS_CONF), watched_tasks(spark) as tasks:
        assert_matches_sql(query(spark, always_on_folder), sql, always_on_folder)
    assert sum(task.received for task in tasks) < 60_000 / 20


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (periods.requested_period_summaries, periods.REQUESTED_PERIOD_SUMMARIES_SQL),
        (periods.requested_top_lists, periods.REQUESTED_TOP_LISTS_SQL),
    ],
    ids=["summaries", "lists"],
)
def test_period_queries_distribute_skewed_listener_across_tasks(
    spark, always_on_folder, query, sql
):
    with session_settings(spark, MANY_TASKS_CONF), watched_tasks(spark) as tasks:
        assert (
            assert_matches_sql(query(spark, always_on_folder), sql, always_on_folder)
            >= 4005
        )
    assert max(task.produced for task in tasks) < 4005 * 20_000 / 500


def test_summaries_do_not_broadcast_data_that_scales_with_requests(
    spark, awkward_folder, final_plan
):
    plan = final_plan(periods.requested_period_summaries(spark, awkward_folder))
    assert not re.search(r"BroadcastHashJoin .*listener_id", plan)


def test_top_lists_do_not_broadcast_data_that_scales_with_requests(
    spark, awkward_folder, capsys, monkeypatch
):
    original_keep_and_measure = ScratchDir.keep_and_measure

    def explain_and_materialize(scratch, df, **metrics):
        df.explain()
        return original_keep_and_measure(scratch, df, **metrics)

    monkeypatch.setattr(ScratchDir, "keep_and_measure", explain_and_materialize)
    periods.requested_top_lists(spark, awkward_folder).explain()
    assert set(re.findall(r"(\w+Join) .*listener_id", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }
