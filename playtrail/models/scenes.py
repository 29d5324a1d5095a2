"""Cluster artists by shared audience into scenes, a proxy for the genres missing from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.graph import bipartite_communities
from playtrail.operators.joins import lookup
from playtrail.plans.affinity import artist_audiences
from playtrail.plans.catalog import Catalog


def cluster_artists(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each played artist with its ``community_id`` (the community's smallest artist id) and community size.

    Clustering runs directly on the bipartite artist-listener graph, without generating artist pairs, and the
    data determines the number of communities. Edge weights are log-scaled to dampen repeated plays.
    """
    edges = artist_audiences(plays, catalog).selectExpr(
        "artist_id AS node",
        "listener_id AS peer",
        "bigint(100 * log1p(plays)) AS weight",
    )
    assignments = bipartite_communities(edges).withColumnRenamed("node", "artist_id")
    communities = assignments.groupBy("community").agg(
        F.min("artist_id").alias("community_id"), F.count("*").alias("community_size")
    )
    enriched = lookup(assignments, communities, ["community"]).join(
        catalog.artists, "artist_id"
    )
    return enriched.select("artist_id", "artist_name", "community_id", "community_size")
