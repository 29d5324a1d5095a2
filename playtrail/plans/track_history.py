"""History of track names and popularity, which are overwritten in the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import epoch_hour, to_utc_timestamp_ntz
from playtrail.operators.joins import lookup
from playtrail.operators.merge import first_per_key
from playtrail.operators.ordered import (
    running_max,
    running_sum,
    with_quantile_slices,
    with_running_aggregates,
)
from playtrail.plans.cursors import PLAY_KEY
from playtrail.plans.feed import FEED_ORDER
from playtrail.sources.scratch import materialize


def track_versions(items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a track's consecutive items with the same name and popularity.

    A version is valid from the fetch time of its first item until that of the next version, in UTC.
    """
    feed_items = materialize(
        items.select(*FEED_ORDER, "track_id", "track_name", "popularity", "fetched_at")
    )
    window_kwargs = {
        "keys": ["track_id"],
        "order": FEED_ORDER,
        "slice_by": F.col("page_range"),
    }
    with_previous = with_running_aggregates(
        with_quantile_slices(feed_items, "page_id", "page_range"),
        **window_kwargs,
        include_current=False,
        before=running_max(F.struct(*FEED_ORDER, "track_name", "popularity")),
    )
    is_new_version = F.expr(
        "before IS NULL OR NOT (before.track_name <=> track_name AND before.popularity <=> popularity)"
    )
    with_change_flag = materialize(
        with_previous.withColumn("opens", is_new_version).drop("before")
    )
    with_version_no = with_running_aggregates(
        with_change_flag,
        **window_kwargs,
        version_no=running_sum(F.col("opens").cast("int")),
    )
    versions = with_version_no.groupBy(
        "track_id", "version_no", "track_name", "popularity"
    ).agg(
        to_utc_timestamp_ntz(F.expr("max(if(opens, fetched_at, NULL))")).alias(
            "valid_from"
        ),
        F.count("*").alias("item_count"),
    )
    next_versions = versions.selectExpr(
        "track_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(next_versions, ["track_id", "version_no"], "left").select(
        "track_id",
        "version_no",
        "track_name",
        "popularity",
        "valid_from",
        "valid_to",
        "item_count",
    )


def popularity_as_of_play(items: DataFrame) -> DataFrame:
    """Return each play with its track's last observed popularity as of the play time, and its latest popularity.

    The as-of join unions plays and observations into one timeline per track and forward-fills the
    observations, so a play is never matched with more than one of them.
    """
    feed_items = materialize(
        items.select(*FEED_ORDER, *PLAY_KEY, "track_id", "popularity", "fetched_at")
    )
    plays = first_per_key(
        feed_items.select(*FEED_ORDER, *PLAY_KEY, "track_id"), PLAY_KEY, FEED_ORDER
    )
    observations = feed_items.filter("popularity IS NOT NULL").selectExpr(
        "track_id",
        "fetched_at AS at",
        "false AS is_play",
        "struct(fetched_at, page_id, item_pos, popularity) AS seen",
    )
    timeline = observations.unionByName(
        plays.selectExpr(
            "track_id", "played_at AS at", "true AS is_play", "listener_id"
        ),
        allowMissingColumns=True,
    )
    forward_filled = with_running_aggregates(
        timeline,
        ["track_id"],
        ["at", "is_play"],
        epoch_hour("at"),
        known=running_max(F.col("seen")),
    )
    latest_popularity = feed_items.groupBy("track_id").agg(
        F.max_by("popularity", F.struct(*FEED_ORDER)).alias("popularity_now")
    )
    return lookup(
        forward_filled.filter("is_play"), latest_popularity, ["track_id"]
    ).select(
        "listener_id",
        to_utc_timestamp_ntz("at").alias("played_at"),
        "track_id",
        F.col("known.popularity").alias("popularity_then"),
        to_utc_timestamp_ntz("known.fetched_at").alias("observed_at"),
        "popularity_now",
    )
