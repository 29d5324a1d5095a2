"""SparkSession setup, with helpers for config overrides, partition sizing and concurrent actions."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Spark's default timestamp encoding (INT96) has no Parquet statistics, so time filters could not skip any data.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Results do not depend on these settings; they only make the jobs faster.
RECOMMENDED_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow a shuffled hash join when the catalog is too large to broadcast, to avoid sorting the plays.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Spark sizes tasks by compressed bytes, but plays expand about 20x in a sort or a hash table.
_BYTES_PER_TASK = 16 * 2**20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_ROWS_PER_PARTITION = 250_000
_NARROW_ROWS_PER_PARTITION = 4_000_000

# Per session and config key: the original value, followed by each active override, oldest first.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = Lock()


def build_session(
    app_name: str = "playtrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore them on exit.

    Blocks may overlap across threads. The newest active override applies, and the last to exit restores the original.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _conf_overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _conf_overrides.setdefault((spark, key), {spark: previous_value})
        overrides[token] = value
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del overrides[token]
            *older_values, latest_value = overrides.values()
            if not older_values:
                del _conf_overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_sort_partitions(row_count: int) -> int:
    """Return the minimum number of partitions needed to sort narrow rows in memory."""
    return max(1, math.ceil(row_count / _NARROW_ROWS_PER_PARTITION))


def target_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of partitions needed to use all cores and sort narrow rows in memory.

    If AQE partition coalescing is disabled, the result is at least the session's shuffle partition count.
    """
    min_partitions = shuffle_partitions(spark)
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    ):
        min_partitions = min(min_partitions, spark.sparkContext.defaultParallelism)
    return max(min_partitions, min_sort_partitions(row_count))


def small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file and shuffle input per task, preserving any lower session limits."""
    return {
        key: str(min(_parse_byte_size(spark.conf.get(key)), _BYTES_PER_TASK))
        for key in _TASK_SIZE_SETTINGS
    }


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def scale_tasks_for(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales the task count with the size of ``df`` to avoid spills.

    This triggers a count, so pass a materialized DataFrame rather than an expensive plan.
    """
    spark = df.sparkSession
    partitions = max(
        shuffle_partitions(spark), math.ceil(df.count() / _ROWS_PER_PARTITION)
    )
    return session_settings(
        spark,
        {**small_task_settings(spark), "spark.sql.shuffle.partitions": str(partitions)},
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, Future[T]]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Blocks until all actions finish. Each future holds its action's result or exception.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with session_settings(spark, PARQUET_SETTINGS), ThreadPoolExecutor(
        max(len(actions), 1)
    ) as pool:
        return {
            name: pool.submit(inherit_job_group(action))
            for name, action in actions.items()
        }
