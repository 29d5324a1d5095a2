from __future__ import annotations

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playtrail.jobs.compaction import compact_plays, compact_table
from playtrail.session import run_concurrently, session_settings
from playtrail.sources.files import Location
from playtrail.sources.scratch import (
    ScratchDir,
    materialize,
    scratch_scope,
    shared_folder,
)
from playtrail.sources.table import MissingTableError, WriteConflictError
from playtrail.sources.warehouse import read_table
from tests.builders import make_df, collect_sorted_rows, utc, write_tables


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('made-up fault'), id) AS id"
    )


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read("plays")


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.selectExpr("id + 10 AS id")) == 2
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("write", ["append", "replace"])
def test_partial_write_is_not_visible_to_readers(spark, warehouse, write):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    with pytest.raises(Exception, match="made-up fault"):
        getattr(table, write)(make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_replace_tables_commits_only_if_all_writes_succeed(spark, warehouse):
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.replace_tables(
            {"good": spark.range(1), "bad": make_failing_df(spark)}
        )
    assert not warehouse.table("good").exists()


def test_commit_on_stale_version_raises_write_conflict(spark, warehouse):
    table = warehouse.table("numbers")
    base_version = table.current()
    staged = table.stage(spark.range(5))
    table.append(spark.range(1))
    with pytest.raises(WriteConflictError):
        table.publish(staged, base_version)
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_conforms_rows_to_table_schema(spark, warehouse):
    table = warehouse.table("things")
    table.append(make_df(spark, "id BIGINT, label STRING", [(1, "one")]))
    table.append(make_df(spark, "extra STRING, id INT", [("ignored", 2)]))
    assert collect_sorted_rows(table.read()) == [(1, "one"), (2, None)]


def test_rewrite_months_leaves_other_partitions_unchanged(spark, warehouse):
    table = warehouse.table("days")
    january = date(2024, 1, 31)
    february = date(2024, 2, 1)
    table.replace(
        make_df(spark, "day DATE, value INT", [(january, 1), (february, 2)]),
        F.col("day"),
    )
    january_files = table.read(months={"2024-01"}).inputFiles()
    table.rewrite_months(
        {"2024-02"}, lambda df: df.withColumn("value", F.lit(9)), F.col("day")
    )
    assert collect_sorted_rows(table.read()) == [(january, 1), (february, 9)]
    assert table.read(months={"2024-01"}).inputFiles() == january_files


def test_imported_table_does_not_modify_source_files(spark, warehouse, tmp_path):
    export_dir = write_tables(tmp_path / "exports", artists=[("a1", "Ash")])
    warehouse.import_tables(export_dir, ["artists"])
    warehouse.table("artists").append(make_df(spark, "artists", [("a2", "Birch")]))
    compact_table(warehouse.table("artists"))
    assert len(warehouse.read("artists").inputFiles()) == 1
    assert collect_sorted_rows(read_table(spark, warehouse.root, "artists")) == [
        ("a1", "Ash"),
        ("a2", "Birch"),
    ]
    assert collect_sorted_rows(read_table(spark, export_dir, "artists")) == [
        ("a1", "Ash")
    ]
    with pytest.raises(FileExistsError, match="already a table"):
        warehouse.import_tables(export_dir, ["artists"])


def test_compaction_partitions_by_local_month_and_rewrites_only_months_with_new_rows(
    spark, warehouse
):
    table = warehouse.table("plays")
    plays = [
        (n, utc(played_at), None)
        for n in range(3)
        for played_at in ("2024-01-31T16:59:59.999999", "2024-01-31T17:00")
    ]
    for play in plays:
        table.append(make_df(spark, "plays", [play]))
    assert compact_plays(warehouse) == 6
    assert [part.month for part in table.current().parts] == ["2024-01", "2024-02"]
    assert len(table.read().inputFiles()) == 2
    assert compact_plays(warehouse) == 0

    plays.append((9, utc("2024-02-10"), "t1"))
    table.append(make_df(spark, "plays", plays[-1:]))
    assert compact_plays(warehouse) == 4
    assert collect_sorted_rows(table.read()) == plays


def test_scratch_dir_uses_shared_folder_and_deletes_only_its_own_files(spark):
    other_df = ScratchDir(spark).keep(spark.range(1))
    with ScratchDir(spark) as scratch:
        file = scratch.keep(spark.range(1)).inputFiles()[0]
        assert Path(shared_folder(spark)).name in Path(file).parts
    assert not Location(spark, file).exists()
    assert collect_sorted_rows(other_df) == [(0,)]


def test_scratch_scope_cleans_up_results_materialized_in_scope_by_any_thread(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        threaded_df = run_concurrently(
            spark, {"one": lambda: materialize(spark.range(1))}
        )["one"].result()
        files = [*threaded_df.inputFiles(), *materialize(spark.range(1)).inputFiles()]
    assert not any(Location(spark, file).exists() for file in files)
    assert (
        collect_sorted_rows(unscoped_df)
        == collect_sorted_rows(materialize(spark.range(1)))
        == [(0,)]
    )


def test_shared_folder_falls_back_to_sql_warehouse_without_checkpoint_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "hdfs:/tables"}
    assert (
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "hdfs:/tables/scratch"
    )
    conf["spark.checkpoint.dir"] = "/shared/"
    assert (
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "/shared"
    )


@pytest.mark.parametrize("pointer", ["1", "", None])
def test_resolves_latest_version_when_pointer_is_stale_empty_or_missing(
    spark, warehouse, pointer
):
    table = warehouse.table("numbers")
    for _ in range(3):
        table.append(spark.range(1))
    pointer_file = Location(spark, f"{table.path}/_versions/latest")
    if pointer is None:
        pointer_file.file_system.delete(pointer_file.path, False)
    else:
        pointer_file.write_text(pointer)
    assert table.current().number == 3


def test_updates_are_merged_on_read_until_compacted(spark, warehouse):
    table = warehouse.table("days")
    january = date(2024, 1, 31)
    february = date(2024, 2, 1)
    table.replace(
        make_df(spark, "value INT, day DATE", [(1, january), (2, february)]),
        F.col("day"),
    )
    for value in (3, None):
        base_version = table.current()
        updates_df = make_df(spark, "value INT, day DATE", [(value, february)])
        table.publish(
            table.stage_update(updates_df, ["day"], base_version, F.col("day")),
            base_version,
            base_version.parts,
        )
    assert not table.current().extends(base_version)
    for min_updates, expected_pending in ((3, 2), (2, 0)):
        table.fold_updates(F.col("day"), min_updates)
        assert len(table.current().updates) == expected_pending
        assert collect_sorted_rows(table.read()) == [(None, february), (1, january)]
    assert table.current().parts[0] == base_version.parts[0]


def test_session_settings_are_restored(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_session_settings_persist_until_last_overlapping_job_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_job:
        first_job.enter_context(session_settings(spark, {key: "7"}))
        with session_settings(spark, {key: "7"}):
            first_job.close()
            assert spark.conf.get(key, None) == "7"
    assert spark.conf.get(key, None) is None
