"""Shared streaming utilities: exactly-once writes, checkpointed state and replay of stored rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrail.operators.ordered import quantile_boundaries
from playtrail.schemas import SCHEMAS
from playtrail.session import session_settings, shuffle_partitions, small_task_settings
from playtrail.sources.files import Location
from playtrail.sources.scratch import ScratchDir, new_scratch_path
from playtrail.sources.table import (
    MAX_UNCOMPACTED_UPDATES,
    CommitMetadata,
    Table,
    month_name,
)

# Watermark delay for jobs that evict old state: how far a row may lag behind the latest one and still be processed.
MAX_LAG = timedelta(minutes=30)

# Streaming defaults, unless overridden in the Spark session. State is stored on disk rather than on the heap,
# and session windows are merged within each input partition before a listener's rows are shuffled to one task.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_STREAM_FINISHED_KEY = "stream finished"
_REPLAYED_ROWS_PER_PARTITION = 250_000
_MAX_ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location, trigger interval and state partition count of a stream.

    Without ``every``, the stream processes the available input and stops. Restarting with the same
    ``checkpoint`` resumes where it left off. ``partitions`` is the number of state partitions; it
    defaults to the session's shuffle partitions and cannot change after the first run.
    """

    checkpoint: str
    every: timedelta | None = None
    partitions: int | None = None


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def write_stream(
    stream_df: DataFrame,
    table: Table,
    config: Schedule,
    write_batch: Callable[[DataFrame, CommitMetadata], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch exactly once.

    ``write_batch`` receives a batch and the metadata it must commit with its final write to ``table``.
    The metadata records the batch id, so a batch redelivered after a restart is detected and skipped.
    """
    spark = stream_df.sparkSession
    if table.current().notes.get(_STREAM_FINISHED_KEY):
        raise ValueError(f"the stream into {table.path} was finished and cannot go on")

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"last batch of {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if table.current().notes.get(last_batch_key, -1) < batch_id:
            write_batch(batch_df, {last_batch_key: batch_id})
        else:
            # The state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_CONF.items()
    }
    settings |= small_task_settings(spark)
    settings["spark.sql.shuffle.partitions"] = str(
        config.partitions or shuffle_partitions(spark)
    )
    # No-data micro-batches can close windows, which only affects the output in append mode.
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
        output_mode == "append"
    ).lower()
    trigger = (
        {"processingTime": format_interval(config.every)}
        if config.every
        else {"availableNow": True}
    )
    with session_settings(spark, settings):
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", config.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(write_idempotently).start()


def merge_batch(
    table: Table,
    changes_df: DataFrame,
    month_col: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    metadata: CommitMetadata,
) -> None:
    """Rewrite the affected month partitions as ``merge(existing_df, changes_df)``, evaluating the batch only once."""
    with ScratchDir(table.spark) as scratch:
        changes_df, metrics = scratch.keep_and_measure(
            changes_df, months=F.collect_set(month_col)
        )
        affected_months = {month_name(day) for day in metrics["months"]}
        table.rewrite_months(
            affected_months,
            lambda existing_df: merge(existing_df, changes_df),
            month_col,
            metadata,
        )


def upsert_batch(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    month_col: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    metadata: CommitMetadata,
) -> None:
    """Upsert only the keys in the batch. Use instead of ``merge_batch`` for tables with large month partitions."""
    table.fold_updates(month_col, MAX_UNCOMPACTED_UPDATES)
    with ScratchDir(table.spark) as scratch:
        changes_df, metrics = scratch.keep_and_measure(
            changes_df, months=F.collect_set(month_col)
        )
        base = table.current()
        existing_df = table.read(
            base, {month_name(day) for day in metrics["months"]}
        ).join(changes_df, list(keys), "left_semi")
        table.publish(
            table.stage_update(merge(existing_df, changes_df), keys, base, month_col),
            base,
            base.parts,
            metadata,
        )


def read_checkpoint_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Read the ``key`` and ``value`` rows of an aggregation's state store, or return ``None`` before the first commit."""
    last_commit = Location(spark, f"{checkpoint}/commits/[0-9]*").last_matching_name()
    return spark.read.format("statestore").load(checkpoint) if last_commit else None


def finalize_stream(table: Table, final_df: DataFrame) -> None:
    """Append the final rows of a stopped stream and mark it as permanently finished. Idempotent."""
    if not table.current().notes.get(_STREAM_FINISHED_KEY):
        table.append(final_df, {_STREAM_FINISHED_KEY: True})


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the schema of the named table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_stream(
    df: DataFrame,
    order_col: Column,
    write_input: Callable[[DataFrame, str], object],
    start_query: Callable[[str, Schedule], StreamingQuery],
    instalments: int = 2,
) -> Schedule:
    """Replay stored rows through a streaming job, and return the config that points to its checkpoint.

    ``write_input`` writes the rows unchanged to a new landing directory, in ``instalments`` chunks of
    ascending ``order_col``. After each chunk, ``start_query`` resumes the stream on that directory from
    its checkpoint. The state partition count exceeds the session's shuffle partitions if a task would
    otherwise get too many rows.
    """
    spark, row_count = df.sparkSession, df.count()
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _REPLAYED_ROWS_PER_PARTITION
    )
    partitions = max(
        min(target_partitions, shuffle_partitions(spark)),
        math.ceil(row_count / _MAX_ROWS_PER_PARTITION),
    )
    config = Schedule(new_scratch_path(spark, "progress"), partitions=partitions)
    landing_path = new_scratch_path(spark, "landing")
    boundaries = quantile_boundaries(df, order_col, instalments)
    for lower_bound, upper_bound in zip([None, *boundaries], [*boundaries, None]):
        chunk_df = df if lower_bound is None else df.filter(order_col > lower_bound)
        write_input(
            (
                chunk_df
                if upper_bound is None
                else chunk_df.filter(order_col <= upper_bound)
            ),
            landing_path,
        )
        start_query(landing_path, config).awaitTermination()
    return config
