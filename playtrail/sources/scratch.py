"""Scratch storage for intermediate results, in the cluster's shared checkpoint directory.

Results are written as Parquet instead of being cached. This survives executor loss, truncates the
lineage of iterative jobs, and gives Spark accurate size statistics for planning the next step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playtrail.session import PARQUET_SETTINGS, session_settings
from playtrail.sources.files import Location

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_SCOPE_PROPERTY = "playtrail.scratch.scope"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or, where that is unset, one in Spark's SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir.rstrip("/")
        if checkpoint_dir
        else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, under the active ``scratch_scope`` if there is one."""
    parent_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or shared_folder(
        spark
    )
    return f"{parent_dir}/playtrail-{label}-{uuid4().hex}"


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict[str, Any]:
    """Write rows to a new directory and return the aggregate metrics observed during the write."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    with session_settings(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.options(**_NO_SUCCESS_MARKER).parquet(
            path, mode="errorifexists", partitionBy=list(partition_by)
        )
    return observation.get if metrics else {}


class ScratchDir:
    """A temporary directory for the intermediate results of one unit of work.

    When used as a context manager, it deletes only its own directory on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = new_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self._own_folder}/{uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as Parquet and return a DataFrame that reads them back."""
        return self.keep_and_measure(rows)[0]

    def keep_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize rows like ``keep``, and also return the given aggregate metrics without a second scan."""
        path = self.new_path()
        observed_metrics = write_parquet(rows, path, **metrics)
        return self._spark.read.schema(rows.schema).parquet(path), observed_metrics

    def discard(self) -> None:
        """Delete the directory and its contents."""
        directory = Location(self._spark, self._own_folder)
        directory.file_system.delete(directory.path, True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows for a result that outlives the call. The files remain until their ``scratch_scope`` exits."""
    return ScratchDir(rows.sparkSession).keep(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch files created by work that this thread started inside the block.

    DataFrames are lazy and may depend on these files, so write or collect them inside the block. Files
    created outside any scope are not cleaned up, like Spark's own checkpoints.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with ScratchDir(spark) as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir.new_path())
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
