"""Running totals with exact distinct counts, which Spark does not support on streams.

A single streaming aggregation keeps a small state row per group and per distinct value in that group.
It pre-aggregates within input partitions before the shuffle and never collects a group's values into
one row, so a skewed group or value cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CounterSpec:
    """``totals`` maps output columns to aggregates; ``distinct`` maps them to the column to count distinct values of.

    Columns listed in ``only_for_totals`` are set to null in the distinct-value rows, which are far more numerous.
    """

    totals: Mapping[str, Column]
    distinct: Mapping[str, str]
    only_for_totals: Sequence[str] = ()

    def track(
        self, stream_df: DataFrame, group_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Build the streaming aggregation, which must be written in update mode."""
        stack_args = "".join(
            f", '{name}', string({column})" for name, column in self.distinct.items()
        )
        stacked_df = stream_df.selectExpr(
            "*",
            f"stack({len(self.distinct) + 1}, '', ''{stack_args}) AS (counter, member)",
        )
        stacked_df = stacked_df.withColumns(
            {
                name: F.expr(f"if(counter = '', {name}, NULL)")
                for name in self.only_for_totals
            }
        )
        # On a stream, current_timestamp() is the batch timestamp. It is checkpointed, so a retry gets the same value.
        timestamped_df = stacked_df.filter("member IS NOT NULL").withColumn(
            "batch_time", F.current_timestamp()
        )
        return timestamped_df.groupBy(*group_cols, "counter", "member").agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
            *(aggregate.alias(name) for name, aggregate in self.totals.items()),
        )

    def changes(
        self, updates_df: DataFrame, group_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Reduce one micro-batch of ``track`` to each updated group's running totals and new distinct value counts."""
        return updates_df.groupBy(*group_cols).agg(
            *(
                F.expr(f"max(if(counter = '', {name}, NULL)) AS {name}")
                for name in self.totals
            ),
            *(
                F.expr(f"count_if(counter = '{name}' AND is_new) AS {name}")
                for name in self.distinct
            ),
        )

    def apply(
        self, existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Merge one micro-batch of changes into the existing groups, replacing totals and adding distinct counts."""
        combined_df = existing_df.selectExpr(*changes_df.columns, "0 AS turn").union(
            changes_df.selectExpr("*", "1")
        )
        return combined_df.groupBy(*keys).agg(
            *(F.max_by(name, "turn").alias(name) for name in self.totals),
            *(F.sum(name).alias(name) for name in self.distinct),
        )
