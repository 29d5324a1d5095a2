"""Tests for the hash-based sampling used to fit models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playtrail.llm.lots import sample_by_hash
from tests.task_log import watched_tasks


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (3, 5), (5, 5), (1000, 1), (1000, 300), (1000, 900)]
)
def test_sample_returns_first_rows_in_hash_order(spark, count, size):
    df = spark.range(count).selectExpr("nullif(id div 2, 1) AS digits")
    expected = df.orderBy(F.xxhash64("digits"), "digits").collect()[:size]
    assert sample_by_hash(df.repartition(3), "digits", size).collect() == expected


def test_no_task_reads_a_full_sample_from_every_partition(spark):
    with watched_tasks(spark) as tasks:
        assert (
            len(
                sample_by_hash(
                    spark.range(50_000, numPartitions=50), "id", 1000
                ).toArrow()
            )
            == 1000
        )
    assert 1000 <= max(task.received for task in tasks) < 2500
