"""Skew-tolerant window operations over ordered rows.

A plain window sorts all rows of a key in a single task. These operators split each key's rows into
contiguous slices of the sort order. Slices are processed independently, and only one summary row per
slice goes through the per-key window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtrail.functions.measures import floor_div
from playtrail.operators.joins import lookup
from playtrail.session import shuffle_partitions

_SLICES_PER_TASK = 4


class RunningAggregate(NamedTuple):
    """An input column, an aggregate function that can also merge its partial results, and an initial value."""

    value: Column
    aggregate: Callable[[str], Column]
    start: int | None = None


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum that is 0 if there are no values."""
    return RunningAggregate(value, F.sum, 0)


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max)


def running_min(value: Column) -> RunningAggregate:
    """Define a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    *,
    descending: bool = False,
    include_current: bool = True,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows, one column per named measure.

    ``slice_by`` must be non-decreasing in ``order``, such as a timestamp truncated to the hour or the slice
    from ``with_quantile_slices``. It only affects partitioning, not the result.
    """
    direction = F.desc if descending else F.asc

    def accumulate(df: DataFrame, window: WindowSpec, frame_end: int) -> DataFrame:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return df.withColumns(
            {
                name: measure.aggregate(name).over(frame)
                for name, measure in measures.items()
            }
        )

    sliced = rows.withColumns(
        {
            "_slice": slice_by,
            **{name: measure.value for name, measure in measures.items()},
        }
    )
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(measure.aggregate(name).alias(name) for name, measure in measures.items())
    )
    # Prepend a seed row to each slice that holds the aggregates of all preceding slices.
    seed_rows = accumulate(
        summaries, Window.partitionBy(*keys).orderBy(direction("_slice")), -1
    ).withColumns(
        {
            name: F.coalesce(name, F.lit(measure.start))
            for name, measure in measures.items()
        }
    )
    seeded = sliced.unionByName(
        seed_rows.withColumn("_opens", F.lit(True)), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc_nulls_last("_opens"), *map(direction, order)
    )
    return (
        accumulate(seeded, slice_window, 0 if include_current else -1)
        .filter("_opens IS NULL")
        .drop("_slice", "_opens")
    )


def with_quantile_slices(rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a slice number that buckets a numeric column of unknown distribution into ranges with similar row counts.

    Computing the quantiles triggers an extra scan, so pass a materialized DataFrame rather than an expensive plan.
    """
    num_slices = shuffle_partitions(rows.sparkSession) * _SLICES_PER_TASK
    boundaries = quantile_boundaries(rows, F.col(input_col).cast("double"), num_slices)
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(rows)


def quantile_boundaries(rows: DataFrame, value: Column, num_ranges: int) -> list:
    """Return sorted, distinct boundaries that split the rows into at most ``num_ranges`` ranges of similar size."""
    if num_ranges < 2:
        return []
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    boundaries = rows.agg(
        F.percentile_approx(value, probabilities, 10 * num_ranges)
    ).first()[0]
    return sorted(set(boundaries or []))


def with_island_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Number each key's islands from 1, starting a new one where consecutive positions differ by over ``max_gap``.

    Rows in the same bucket of width ``max_gap + 1`` always share an island, so gaps are detected between buckets.
    The per-key window is therefore bounded by the range of positions rather than by the row count.
    """
    bucketed = rows.withColumn("_position", position).withColumn(
        "_slot", floor_div(F.col("_position"), max_gap + 1)
    )
    buckets = bucketed.groupBy(*keys, "_slot").agg(
        F.min("_position").alias("low"), F.max("_position").alias("high")
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_island_start = F.coalesce(
        F.col("low") - F.lag("high").over(window) > max_gap, F.lit(True)
    )
    islands = buckets.withColumn("opens", is_island_start).select(
        *keys, "_slot", F.count_if("opens").over(window).alias(output_col)
    )
    return lookup(bucketed, islands, [*keys, "_slot"]).select(*rows.columns, output_col)
