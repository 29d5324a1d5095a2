"""Top-N and row-numbering operators that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit within each input partition before the shuffle, so even the largest group
    shuffles at most ``n`` rows per partition.
    """
    rank_no = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n)


def top_rows_with_ties(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return all rows tied for their group's highest ``measure``, pruned before the shuffle like ``top_n_per_group``."""
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc(measure)))
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a global, 1-based row number in the given order.

    Rows are sorted across the cluster and numbered within each partition. Only the per-partition counts
    are combined, to compute each partition's offset. The sorted rows are materialized first, because
    recomputing them could produce different partition boundaries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    offsets = partition_sizes.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - size + 1 - first_id AS _shift"
    )
    # Safe to broadcast: there is one offset row per partition, regardless of input size.
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, F.expr("_id + _shift").alias(output_col)
    )
