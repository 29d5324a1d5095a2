"""Helpers for reading per-task row counts and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Metrics for one task: shuffle records read, maximum output rows of any operator, and shuffle bytes written."""

    received: int
    produced: int
    bytes_sent: int


def build_event_log_conf(log_dir: Path) -> dict[str, str]:
    """Return the Spark configuration that enables event logging for task metrics."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            [
                "SparkListenerTaskStart",
                "SparkListenerStageSubmitted",
                "SparkListenerStageCompleted",
                "org.apache.spark.sql.execution.ui",
            ]
        ),
    }


@contextmanager
def watched_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the metrics of the tasks that ran inside the block."""
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    tasks = []
    start_ms = time.time() * 1000
    marker = uuid4().hex
    with path.open("rb") as log_file:
        log_file.seek(0, 2)
        yield tasks
        spark.sparkContext.setJobDescription(marker)
        spark.range(1).collect()
        spark.sparkContext.setJobDescription(None)
        log_bytes, deadline = log_file.read(), time.monotonic() + 60
        while marker.encode() not in log_bytes:
            assert time.monotonic() < deadline, "the event log is not being written"
            time.sleep(0.05)
            log_bytes += log_file.read()
    for line in log_bytes.partition(marker.encode())[0].splitlines():
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
            event = json.loads(line)
            accumulators, metrics = event["Task Info"]["Accumulables"], event.get(
                "Task Metrics"
            )
            row_counts = [
                int(acc["Update"])
                for acc in accumulators
                if acc.get("Name") == "number of output rows"
            ]
            if metrics and event["Task Info"]["Launch Time"] >= start_ms:
                shuffle_bytes = metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                tasks.append(
                    Task(
                        metrics["Shuffle Read Metrics"]["Total Records Read"],
                        max(row_counts, default=0),
                        shuffle_bytes,
                    )
                )
