"""Approximate queries based on bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import estimates
from playtrail.queries.common import read_catalog, read_items, create_temp_warehouse
from playtrail.sources.warehouse import read_table


def approx_period_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, then estimate distinct counts for each requested date range from the sketches alone."""
    table = create_temp_warehouse(spark, data_dir).table("daily_sketches")
    table.replace(
        estimates.daily_sketches(
            read_table(spark, data_dir, "plays"), read_catalog(spark, data_dir)
        )
    )
    return estimates.estimate_distinct_counts(
        read_table(spark, data_dir, "report_requests"), table.read()
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tracks with at least 0.1% of a month's plays."""
    return estimates.heavy_hitter_tracks(read_table(spark, data_dir, "plays"))


APPROX_HEAVY_TRACKS_SQL = """
SELECT date_trunc('month', played_at::TIMESTAMP + INTERVAL 7 HOUR)::DATE AS month_start, track_id,
       count(*) AS approx_plays, sum(count(*)) OVER (PARTITION BY month_start)::BIGINT AS month_plays
FROM plays WHERE track_id IS NOT NULL GROUP BY month_start, track_id QUALIFY approx_plays * 1000 >= month_plays
"""


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 latency between a play and its arrival in the feed."""
    return estimates.feed_delay_quantiles(read_items(spark, data_dir))
