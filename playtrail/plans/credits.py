"""Analysis of the feed's full artist credits, of which the catalog stores only one artist per album."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.graph import connected_components
from playtrail.operators.joins import lookup
from playtrail.operators.merge import first_per_key
from playtrail.plans.cursors import PLAY_KEY
from playtrail.plans.feed import FEED_ORDER
from playtrail.sources.scratch import materialize


def compare_artist_credits(items: DataFrame) -> DataFrame:
    """Count each artist's plays as lead artist, as any credited artist, and as album artist."""
    item_credits = materialize(
        items.select(
            *FEED_ORDER, *PLAY_KEY, "album_id", "artist_id", "credited_artist_ids"
        )
    )
    album_artists = item_credits.groupBy("album_id").agg(
        F.min_by("artist_id", F.struct(*FEED_ORDER)).alias("album_artist_id")
    )
    play_counts = (
        first_per_key(item_credits, PLAY_KEY, FEED_ORDER)
        .groupBy("album_id", "artist_id", "credited_artist_ids")
        .count()
    )
    roles = lookup(play_counts, album_artists, ["album_id"]).selectExpr(
        "count",
        """stack(3, 'lead', array(artist_id), 'credited', credited_artist_ids, 'album', array(album_artist_id))
           AS (role, artist_ids)""",
    )
    role_totals = (
        F.expr(f"sum(if(role = '{role}', count, 0)) AS {role}_plays")
        for role in ("lead", "credited", "album")
    )
    return (
        roles.withColumn("artist_id", F.explode("artist_ids"))
        .groupBy("artist_id")
        .agg(*role_totals)
    )


def collaboration_groups(items: DataFrame) -> DataFrame:
    """Return each credited artist's connected component in the collaboration graph and direct collaborator count."""
    lineups = materialize(
        items.select(F.sort_array("credited_artist_ids").alias("artist_ids")).distinct()
    )
    # Linking each artist to the first in the lineup yields the same components as linking every pair.
    edges = lineups.selectExpr(
        "explode(artist_ids) AS artist_id", "get(artist_ids, 0) AS first_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "artist_id")
    component_sizes = components.groupBy(F.col("component").alias("group_id")).count()
    artist_groups = lookup(
        _count_collaborators(lineups), components, ["artist_id"]
    ).selectExpr(
        "artist_id", "coalesce(component, artist_id) AS group_id", "partner_count"
    )
    return lookup(artist_groups, component_sizes, ["group_id"]).selectExpr(
        "artist_id", "group_id", "zeroifnull(count) + 1 AS group_size", "partner_count"
    )


def _count_collaborators(lineups: DataFrame) -> DataFrame:
    """Count each artist's distinct collaborators: those in their largest lineup plus those found only in others.

    The largest lineup is counted by its size, so a track with very many credits is not exploded into pairs.
    """
    hashed_lineups = lineups.selectExpr(
        "sha2(to_json(artist_ids), 256) AS line_up", "artist_ids"
    )
    members = hashed_lineups.selectExpr(
        "line_up", "size(artist_ids) AS size", "explode(artist_ids) AS artist_id"
    )
    largest_lineups = materialize(
        members.groupBy("artist_id").agg(
            F.max(F.struct("size", "line_up")).alias("largest")
        )
    )
    additional_counts = (
        lookup(members, largest_lineups, ["artist_id"])
        .filter("line_up != largest.line_up AND size > 1")
        .join(hashed_lineups, "line_up")
        .selectExpr("artist_id", "largest.line_up", "explode(artist_ids) AS partner_id")
        .distinct()
        .join(
            members.selectExpr("line_up", "artist_id AS partner_id"),
            ["line_up", "partner_id"],
            "left_anti",
        )
        .groupBy("artist_id")
        .count()
    )
    return largest_lineups.join(additional_counts, "artist_id", "left").selectExpr(
        "artist_id", "largest.size - 1 + zeroifnull(count) AS partner_count"
    )
