"""Partition rows by time and key before enriching them, to avoid shuffling or sorting wide rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import month_start
from playtrail.operators.joins import frequent_key_condition, lookup
from playtrail.session import target_partition_count, min_sort_partitions

# Maximum distinct months per time range, so that a task can keep one file open per month.
MONTHS_PER_RANGE = 16
# Approximate size of one replicated details row, as a multiple of the key size.
_KEYS_PER_COPY = 5
# Minimum support that Spark accepts for frequent-item detection.
_MIN_SHARE = 1e-4


def join_details_by_time_range(
    df: DataFrame, time_col: str, key_col: str, details: DataFrame, key_count: int
) -> DataFrame:
    """Left-join ``details`` on ``key_col`` and replace that column with the detail fields, null for unmatched keys.

    ``details`` has about ``key_count`` rows, each with a key and the struct ``details``.

    Each partition holds one hash bucket of keys within one range of the wall-clock ``time_col``, sorted by key.
    The details are replicated per range, so larger inputs get more buckets rather than more ranges.
    Time is split only to use all cores and to limit the months per range. Hot keys are salted
    across all buckets.
    """
    span_row_counts, span_boundaries = _month_spans(df, time_col)
    max_span_rows = max(span_row_counts, default=0)
    # Size partitions to be half full, leaving room for the details.
    num_buckets = min_sort_partitions(2 * max_span_rows)
    quantile_boundaries = _time_boundaries(
        df,
        time_col,
        math.ceil(target_partition_count(df.sparkSession, max_span_rows) / num_buckets),
    )
    num_ranges = len(span_boundaries) + len(quantile_boundaries) + 1
    ranged = df.withColumn(
        "_range",
        F.expr(
            f"{_range_index_sql(time_col, span_boundaries)} + {_range_index_sql(time_col, quantile_boundaries)}"
        ),
    )

    # Finding the ranges in which each key occurs shuffles up to one key per row, which can cost more than it saves.
    if num_ranges * key_count * _KEYS_PER_COPY <= sum(span_row_counts):
        replicated = details.withColumn(
            "_range", F.explode(F.sequence(F.lit(0), F.lit(num_ranges - 1)))
        )
    else:
        ranges_by_key = ranged.groupBy(key_col).agg(
            F.collect_set("_range").alias("_range")
        )
        replicated = lookup(details, ranges_by_key, [key_col], "inner").withColumn(
            "_range", F.explode("_range")
        )

    hot_key_share = max(1 / (4 * num_ranges * num_buckets), _MIN_SHARE)
    num_salts = (
        F.when(
            frequent_key_condition(df, key_col, hot_key_share), num_buckets
        ).otherwise(1)
        if num_buckets > 1
        else F.lit(1)
    )
    ranged = ranged.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated = replicated.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    partition_id = (
        F.col("_range") * num_buckets
        + (F.pmod(F.hash(key_col), num_buckets) + F.col("_salt")) % num_buckets
    )
    combined = ranged.unionByName(replicated, allowMissingColumns=True).withColumn(
        "_partition", partition_id
    )
    combined = combined.drop("_range", "_salt").repartitionById(
        num_ranges * num_buckets, "_partition"
    )

    details_first_window = Window.partitionBy(key_col, "_partition").orderBy(
        F.isnull("details"), time_col
    )
    filled_details = F.first("details").over(
        details_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    non_key_cols = [name for name in df.columns if name != key_col]
    return (
        combined.withColumn("_filled", filled_details)
        .filter("details IS NULL")
        .select(*non_key_cols, "_filled.*")
    )


def _month_spans(df: DataFrame, time_col: str) -> tuple[list[int], list[str]]:
    """Batch non-empty months into spans of ``MONTHS_PER_RANGE``; return their row counts and the boundaries between them."""
    by_month = df.groupBy(F.unix_date(month_start(time_col)).alias("month"))
    months = by_month.agg(
        F.count("*").alias("size"), F.max(time_col).cast("string").alias("end")
    ).collect()
    spans = list(
        batched(
            sorted(months, key=lambda row: (row.month is not None, row.month)),
            MONTHS_PER_RANGE,
        )
    )
    return [sum(month.size for month in span) for span in spans], [
        span[-1].end for span in spans[:-1]
    ]


def _time_boundaries(df: DataFrame, time_col: str, num_ranges: int) -> list[str]:
    """Return ascending timestamps that split the rows evenly, as strings so that any year can be represented."""
    if num_ranges == 1:
        return []
    percentiles = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges + 1))})"
    )
    upper_bounds = df.agg(
        F.percentile_approx(time_col, percentiles, 10 * num_ranges).cast(
            "array<string>"
        )
    ).first()[0]
    return list(dict.fromkeys(upper_bounds or []))[:-1]


def _range_index_sql(time_col: str, boundaries: Sequence[str], offset: int = 0) -> str:
    """Build a SQL binary search that counts the boundaries earlier than ``time_col``."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left_sql = _range_index_sql(time_col, boundaries[:mid], offset)
    right_sql = _range_index_sql(time_col, boundaries[mid + 1 :], offset + mid + 1)
    return (
        f"if(`{time_col}` > TIMESTAMP_NTZ '{boundaries[mid]}', {right_sql}, {left_sql})"
    )
