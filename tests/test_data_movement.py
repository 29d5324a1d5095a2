"""Tests for shuffle volume with broadcast joins disabled, and for skew across tasks."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playtrail.jobs.erasure import erase_unlinked_accounts
from playtrail.jobs.ingest import backfill
from playtrail.jobs.refresh import (
    FACT_TABLE,
    read_fact,
    read_fact_changes,
    refresh_fact,
    update_fact,
)
from playtrail.jobs.report import REPORT_PLAYS_TABLE, write_report
from playtrail.models.recommendations import Recommender
from playtrail.operators import joins
from playtrail.operators.graph import page_rank
from playtrail.operators.nearest import top_k_similar_sets
from playtrail.operators.time_ranges import MONTHS_PER_RANGE
from playtrail.plans.catalog import Catalog
from playtrail.plans.fact import build_fact
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.plans.polling import shortest_overflow_intervals
from playtrail.queries.common import TODAY
from playtrail.session import session_settings
from playtrail.sources.landing import land_pages, read_pages
from playtrail.sources.table import Table
from playtrail.sources.warehouse import read_table
from playtrail.streaming.runtime import replay_stream
from tests.builders import make_df, item, page, collect_sorted_rows, utc, write_tables
from tests.task_log import watched_tasks

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
}
PLAY_COUNT = 20_000


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write synthetic plays for 100 listeners, each limited to 60 of 1,000 tracks with random IDs and names."""
    rng, start = Random(3), utc("2024-03-01")
    track_ids = ["t1", *(rng.randbytes(32).hex() for _ in range(999))]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        plays=[
            (
                n % 100,
                start + timedelta(seconds=2 * n),
                track_ids[n % 100 * 9 + rng.randrange(60)],
            )
            for n in range(PLAY_COUNT)
        ],
        tracks=[
            (track_id, rng.randbytes(100).hex(), "b1", 1000, 1)
            for track_id in track_ids
        ],
        albums=[("b1", "First", "album", None, None, "a1")],
        artists=[("a1", "Ash")],
        listeners=[(n, "UTC") for n in range(99)],
    )


@pytest.fixture
def small_partitions(spark, monkeypatch):
    """Target 5,000 narrow rows per partition, with the partition count determined by row count alone."""
    monkeypatch.setattr("playtrail.session._NARROW_ROWS_PER_PARTITION", 5000)
    with session_settings(spark, SINGLE_PARTITION_CONF):
        yield


def collect_task_metrics(spark, action, conf=NO_BROADCAST_CONF):
    with session_settings(spark, conf), watched_tasks(spark) as tasks:
        action()
    return tasks


def measure_bytes_per_play(spark, action):
    return (
        sum(task.bytes_sent for task in collect_task_metrics(spark, action))
        / PLAY_COUNT
    )


def generate_plays(spark, count):
    """Generate one play per second, starting on 2024-03-01."""
    columns = (
        "id % 500 AS listener_id",
        "timestamp_seconds(1709251200 + id) AS played_at",
        "'t1' AS track_id",
    )
    return spark.range(count).selectExpr(*columns)


def assert_fact_is_current(warehouse):
    expected_df = build_fact(warehouse.read("plays"), Catalog.read(warehouse.read))
    assert collect_sorted_rows(read_fact(warehouse)) == collect_sorted_rows(expected_df)


def test_page_rank_does_not_shuffle_edges_every_iteration(spark):
    pairs = spark.range(400 * 400).selectExpr(
        "id DIV 400 AS source", "id % 400 AS target", "1L AS weight"
    )
    edges = pairs.filter("source < target")
    assert (
        sum(
            task.received
            for task in collect_task_metrics(spark, lambda: page_rank(edges))
        )
        < 5 * edges.count()
    )


def test_fact_update_does_not_shuffle_full_fact_rows(spark, warehouse, history):
    warehouse.import_tables(history, LOAD_ORDER)
    refresh_fact(warehouse)
    backfill(
        warehouse,
        make_df(spark, "feed_pages", [page(1, [item(utc("2024-03-20"), "t1")])]),
    )
    assert measure_bytes_per_play(spark, lambda: update_fact(warehouse)) < 500
    assert (
        measure_bytes_per_play(spark, lambda: read_fact_changes(warehouse).collect())
        == 0
    )

    warehouse.table("plays").append(
        make_df(spark, "plays", [(1, utc("2024-05-01"), None)])
    )
    update_fact(warehouse)
    assert collect_sorted_rows(
        read_fact_changes(warehouse), "played_month", "change_type"
    ) == [(5, "insert")]


def test_top_k_similar_sets_does_not_shuffle_pairs(spark):
    members = (
        spark.range(8000)
        .selectExpr("id DIV 8 AS set_id", "pmod(xxhash64(id), 30) AS element")
        .distinct()
    )
    assert (
        sum(
            task.received
            for task in collect_task_metrics(
                spark, lambda: top_k_similar_sets(members, 5)
            )
        )
        < 1000 * 1000 / 4
    )


def test_recommender_does_not_repeat_track_ids_in_shuffled_pairs_and_votes(
    spark, history
):
    plays = read_table(spark, history, "plays")
    assert (
        measure_bytes_per_play(
            spark, lambda: Recommender.train(plays).recommend(plays).collect()
        )
        < 550
    )


def test_retried_rebuild_sorts_files_by_track_and_play_time(
    warehouse, history, broken_table
):
    warehouse.import_tables(history, LOAD_ORDER)
    with broken_table(FACT_TABLE), pytest.raises(OSError):
        refresh_fact(warehouse)
    assert refresh_fact(warehouse) == PLAY_COUNT
    for path in read_fact(warehouse).inputFiles():
        rows = [
            tuple(row)
            for row in warehouse.spark.read.parquet(path)
            .select("track_id", "played_at")
            .collect()
        ]
        assert rows == sorted(rows)


def test_landed_pages_are_compressed(spark, tmp_path):
    pages = make_df(
        spark,
        "feed_pages",
        [page(n, [item(utc("2024-03-20"))] * 20) for n in range(100)],
    )
    land_pages(pages, str(tmp_path))
    assert collect_sorted_rows(read_pages(spark, str(tmp_path))) == collect_sorted_rows(
        pages
    )
    raw_size = sum(len(body) for (body,) in collect_sorted_rows(pages, "body"))
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) < raw_size / 4


def test_rebuild_shuffles_plays_only_once(spark, warehouse, history):
    warehouse.import_tables(history, LOAD_ORDER)
    warehouse.table("plays").replace(generate_plays(spark, 100_000))
    assert (
        sum(
            task.received
            for task in collect_task_metrics(spark, lambda: refresh_fact(warehouse))
        )
        < 120_000
    )


def test_rebuild_does_not_replicate_dimension_rows_as_task_count_grows(
    spark, warehouse, history, small_partitions
):
    warehouse.import_tables(history, LOAD_ORDER)
    tasks = collect_task_metrics(spark, lambda: refresh_fact(warehouse))
    # Each of the 1,000 tracks is shuffled once per join: with albums, artists and plays.
    assert sum(task.received for task in tasks) < PLAY_COUNT + 3500
    assert max(task.received for task in tasks) < 5000
    assert_fact_is_current(warehouse)


@pytest.mark.parametrize("track", ["t1", "unknown", None])
def test_rebuild_distributes_skewed_track_across_tasks(
    spark, warehouse, history, small_partitions, track
):
    warehouse.import_tables(history, LOAD_ORDER)
    warehouse.table("plays").append(
        make_df(
            spark,
            "plays",
            [(listener_id, utc("2024-03-20"), track) for listener_id in range(10_000)],
        )
    )
    assert (
        max(
            task.received
            for task in collect_task_metrics(spark, lambda: refresh_fact(warehouse))
        )
        < 5000
    )
    assert_fact_is_current(warehouse)


def test_rebuild_limits_months_written_per_task(
    spark, warehouse, history, small_partitions
):
    warehouse.import_tables(history, LOAD_ORDER)
    older_plays = [
        (1, utc("2021-01-01") + timedelta(days=day), "t1") for day in range(1100)
    ]
    warehouse.table("plays").append(make_df(spark, "plays", older_plays))
    refresh_fact(warehouse)
    files_per_task = Counter(
        Path(path).name.split("-")[1] for path in read_fact(warehouse).inputFiles()
    )
    assert max(files_per_task.values()) <= MONTHS_PER_RANGE
    assert_fact_is_current(warehouse)


def test_fact_bucketed_by_track_is_correct_after_update_and_erasure(
    spark, warehouse, history, small_partitions
):
    warehouse.import_tables(history, [*LOAD_ORDER, "listeners"])
    refresh_fact(warehouse)
    remaining_tracks = warehouse.read("tracks").filter("track_id NOT LIKE 'a%'")
    warehouse.table("tracks").replace(
        remaining_tracks.withColumn(
            "popularity", F.expr("if(track_id LIKE 'b%', 2, 1)")
        )
    )
    affected_count = warehouse.read("plays").filter("track_id RLIKE '^[ab]'").count()
    assert update_fact(warehouse) == affected_count
    assert (
        collect_sorted_rows(read_fact_changes(warehouse), "change_type")
        == [("update",)] * affected_count
    )
    assert_fact_is_current(warehouse)
    erase_unlinked_accounts(warehouse)
    assert_fact_is_current(warehouse)


def test_erasure_does_not_shuffle_full_fact_rows_and_preserves_latest_changes(
    spark, warehouse, history
):
    warehouse.import_tables(history, [*LOAD_ORDER, "listeners"])
    refresh_fact(warehouse)
    warehouse.table("plays").append(
        make_df(
            spark,
            "plays",
            [(listener_id, utc("2024-03-20"), "t1") for listener_id in (1, 99)],
        )
    )
    update_fact(warehouse)
    assert (
        measure_bytes_per_play(spark, lambda: erase_unlinked_accounts(warehouse)) < 500
    )
    assert collect_sorted_rows(
        read_fact_changes(warehouse), "listener_id", "change_type"
    ) == [(1, "insert")]


def test_report_parallelism_scales_with_input_size(spark, warehouse, history):
    warehouse.import_tables(history, LOAD_ORDER)
    warehouse.table("plays").replace(generate_plays(spark, 510_000))
    refresh_fact(warehouse)
    tasks = collect_task_metrics(
        spark, lambda: write_report(warehouse, today=TODAY), SINGLE_PARTITION_CONF
    )
    assert max(task.received for task in tasks) < 400_000
    assert warehouse.read(REPORT_PLAYS_TABLE).count() == 510_000


def test_replay_state_partitions_scale_with_input_size(spark):
    stub_query = SimpleNamespace(awaitTermination=lambda: None)
    with session_settings(spark, SINGLE_PARTITION_CONF):
        schedule = replay_stream(
            spark.range(3_000_000),
            F.col("id"),
            lambda *_: None,
            lambda *_: stub_query,
            instalments=1,
        )
    assert schedule.partitions == 3


def test_overflow_interval_parallelism_scales_with_input_size(spark):
    tasks = collect_task_metrics(
        spark,
        lambda: shortest_overflow_intervals(generate_plays(spark, 1_000_000)).collect(),
        SINGLE_PARTITION_CONF,
    )
    assert max(task.received for task in tasks) < 750_000


def test_salting_replicates_only_hot_keys(spark):
    plays = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 'hit', hex(id)) AS track_id"
    )
    tracks = plays.selectExpr("track_id", "track_id AS found").distinct()
    joined = joins.salted_lookup(
        plays, tracks, ["track_id"], 16, joins.frequent_key_condition(plays, "track_id")
    )
    tasks = collect_task_metrics(
        spark,
        joined.collect,
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"},
    )
    assert joined.filter("found = track_id").count() == 30_000
    assert sum(task.received for task in tasks) < 100_000
    assert max(task.received for task in tasks) < 15_000
